-- uses: judged_days, flagged_days, attempt_totals
SELECT report_type, client, provider, daily, 'kept' AS origin, COLUMNS('^scrapper_')
FROM judged_days
WHERE NOT flagged
UNION ALL
SELECT report_type, client, provider, daily, 'rescraped', COLUMNS('^scrapper_')
FROM attempt_totals SEMI JOIN flagged_days USING (report_type, client, provider, daily)
WHERE is_highest
