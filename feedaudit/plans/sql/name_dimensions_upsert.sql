-- uses: findings
SELECT * FROM (
    SELECT 'clients' AS table_name, client_id AS id, client AS name, false AS is_new
    FROM stored_clients
    UNION SELECT 'providers', provider_id, provider, false FROM stored_providers
    UNION SELECT 'clients', client_id, client, true FROM findings WHERE mapped
    UNION SELECT 'providers', provider_id, provider, true FROM findings WHERE mapped
    UNION SELECT 'reports', report_id, report_type, true FROM findings WHERE mapped
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY is_new, name) = 1
