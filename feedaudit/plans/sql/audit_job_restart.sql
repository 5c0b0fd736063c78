-- uses: audit_backfill, active_clients
WITH loads AS (
    SELECT report_type, report_id, unnest([DATE '2024-01-30', DATE '2024-01-31']) AS audit_date,
           unnest([202401300930, 202401310930]) AS execution_id
    FROM report_ids
    WHERE report_type = 'SELLOUT'
), facts AS (
    SELECT execution_id, report_id, COLUMNS('^scrapper_')
    FROM stored_indicators ANTI JOIN loads USING (execution_id, report_id)
    UNION ALL
    SELECT execution_id, report_id, COLUMNS('^scrapper_')
    FROM audit_backfill
    JOIN loads USING (report_type, audit_date)
    JOIN provider_ids USING (provider)
    JOIN active_clients USING (client)
    WHERE client_id IS NOT NULL
)
SELECT execution_id, report_id, count(*) AS fact_rows, coalesce(sum(COLUMNS('^scrapper_')), 0)
FROM facts
GROUP BY ALL
