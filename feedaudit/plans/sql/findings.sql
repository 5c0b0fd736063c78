-- uses: flagged_days, active_clients
SELECT f.*, client_id, provider_id, report_id,
       regexp_replace(execution_date, '[^0-9]', '', 'g')::BIGINT AS execution_id,
       strftime(daily, '%Y%m%d')::BIGINT AS daily_id,
       client_id IS NOT NULL AND provider_id IS NOT NULL AND report_id IS NOT NULL AS mapped
FROM flagged_days f
LEFT JOIN active_clients USING (client)
LEFT JOIN provider_ids USING (provider)
LEFT JOIN report_ids USING (report_type)
