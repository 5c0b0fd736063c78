SELECT CASE grouping(report_id, provider_id, daily_month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'provider' WHEN 3 THEN 'report' ELSE 'total'
       END AS level,
       report_id, provider_id, daily_year, daily_month, count(*) AS finding_count,
       count(DISTINCT client_id) AS client_count
FROM (SELECT DISTINCT report_id, client_id, provider_id, daily_id FROM stored_indicators)
JOIN stored_days USING (daily_id)
GROUP BY ROLLUP (report_id, provider_id, (daily_year, daily_month))
HAVING finding_count > 0
