-- uses: active_clients
SELECT report_type, client, provider, config_report_id, lower(client) AS source_name, source_host
FROM feed_registry JOIN active_clients USING (client)
WHERE report_type IN ('SELLOUT', 'INVENTORY')
