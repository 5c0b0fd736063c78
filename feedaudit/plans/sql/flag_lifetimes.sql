WITH sightings AS (
    SELECT *, max(execution_id) OVER (PARTITION BY report_id) AS newest,
           dense_rank() OVER (PARTITION BY report_id ORDER BY execution_id)
           - dense_rank() OVER (PARTITION BY report_id, client_id, provider_id, daily_id
                                ORDER BY execution_id) AS spell
    FROM stored_indicators
)
SELECT report_id, client_id, provider_id, daily_id, min(execution_id) AS first_execution_id,
       max(execution_id) AS last_execution_id, count(DISTINCT execution_id) AS execution_count,
       count(DISTINCT spell) AS spell_count, bool_or(execution_id = newest) AS is_open
FROM sightings
GROUP BY ALL
