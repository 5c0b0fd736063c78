SELECT client_id, client, count(*) AS fact_rows, count(DISTINCT d.daily_id) AS day_rows,
       count(DISTINCT p.provider_id) AS provider_rows, max(execution_id) AS latest_execution_id
FROM stored_indicators f
LEFT JOIN stored_clients USING (client_id)
LEFT JOIN stored_days d ON d.daily_id = f.daily_id
LEFT JOIN stored_providers p ON p.provider_id = f.provider_id
GROUP BY ALL
