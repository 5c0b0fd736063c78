SELECT min(id) AS id, * EXCLUDE (id) FROM stored_indicators GROUP BY ALL
