-- uses: replayed_findings
SELECT report_type, client, provider, daily, min(audit_date) AS first_audit_date,
       max(audit_date) AS last_audit_date, count(*) AS audit_count,
       (min(audit_date) - daily)::INT AS delay_days
FROM replayed_findings
WHERE awaited = 'rows'
GROUP BY report_type, client, provider, daily
