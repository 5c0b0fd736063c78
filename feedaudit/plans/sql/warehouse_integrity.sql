SELECT table_name, missing AS id, count(*) AS fact_rows, min(execution_id) AS first_execution_id,
       max(execution_id) AS last_execution_id
FROM (
    SELECT 'daily' AS table_name, daily_id AS missing, execution_id
    FROM stored_indicators ANTI JOIN stored_days USING (daily_id)
    UNION ALL
    SELECT 'clients', client_id, execution_id
    FROM stored_indicators ANTI JOIN stored_clients USING (client_id)
    UNION ALL
    SELECT 'providers', provider_id, execution_id
    FROM stored_indicators ANTI JOIN stored_providers USING (provider_id)
)
GROUP BY ALL
