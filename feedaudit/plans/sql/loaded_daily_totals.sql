SELECT daily, sum(COLUMNS('^scrapper_(.*)')) AS 'database_\1'
FROM stored_indicators JOIN stored_days USING (daily_id)
WHERE execution_id = (SELECT max(execution_id) FROM stored_indicators)
GROUP BY ALL
