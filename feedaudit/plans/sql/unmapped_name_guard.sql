-- uses: findings
SELECT kind, name, count(DISTINCT (report_type, client, provider)) AS feed_count,
       count(*) AS flagged_day_count
FROM (
    SELECT 'client' AS kind, client AS name, * FROM findings WHERE client_id IS NULL
    UNION ALL
    SELECT 'provider', provider, * FROM findings WHERE provider_id IS NULL
    UNION ALL
    SELECT 'report_type', report_type, * FROM findings WHERE report_id IS NULL
)
GROUP BY ALL
