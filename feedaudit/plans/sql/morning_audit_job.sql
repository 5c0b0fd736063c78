-- uses: audit_reports, findings
WITH new_clients AS (
    SELECT client_id, first(client ORDER BY report_type <> 'SELLOUT', client) AS new_client
    FROM findings WHERE mapped GROUP BY ALL
), new_providers AS (
    SELECT provider_id, first(provider ORDER BY report_type <> 'SELLOUT', provider) AS new_provider
    FROM findings WHERE mapped GROUP BY ALL
)
SELECT 202401310930 AS execution_id, report_id, client_id, provider_id, daily,
       coalesce(client, new_client) AS client, coalesce(provider, new_provider) AS provider,
       COLUMNS('^scrapper_')
FROM audit_reports
JOIN new_clients USING (client_id)
JOIN new_providers USING (provider_id)
LEFT JOIN stored_clients USING (client_id)
LEFT JOIN stored_providers USING (provider_id)
