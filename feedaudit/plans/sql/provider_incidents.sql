-- uses: judged_days, broken_fences
SELECT report_type, provider, daily, count(*) AS clients_reporting,
       count(*) FILTER (flagged) AS clients_flagged,
       count(*) FILTER (flagged AND direction = 'low') AS clients_low,
       count(*) FILTER (flagged AND direction = 'high') AS clients_high
FROM judged_days
LEFT JOIN (FROM broken_fences WHERE metric LIKE '%qty') USING (report_type, client, provider, daily)
GROUP BY ALL
HAVING clients_flagged >= 2 AND 2 * clients_flagged >= clients_reporting
