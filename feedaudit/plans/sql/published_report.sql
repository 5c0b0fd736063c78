SELECT report_id, execution_id, client_id, client, provider_id, provider, daily,
       sum(COLUMNS('^scrapper_'))
FROM (FROM stored_indicators QUALIFY execution_id = max(execution_id) OVER (PARTITION BY report_id))
JOIN stored_days USING (daily_id)
JOIN stored_clients USING (client_id)
JOIN stored_providers USING (provider_id)
GROUP BY ALL
