SELECT report_id, client_id, provider_id, daily_id,
       CASE sum(DISTINCT age) WHEN 1 THEN 'new' WHEN 2 THEN 'gone' ELSE 'persisting' END AS status,
       max(scrapper_rows) FILTER (age = 2) AS previous_rows,
       max(scrapper_rows) FILTER (age = 1) AS latest_rows
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY report_id ORDER BY execution_id DESC) AS age
    FROM stored_indicators
)
WHERE age <= 2
GROUP BY ALL
