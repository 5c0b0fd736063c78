-- uses: raw_daily_totals, tested_metrics
SELECT metric, count(x) AS day_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM tested_metrics
LEFT JOIN (UNPIVOT raw_daily_totals ON COLUMNS('^scrapper_') INTO NAME metric VALUE x)
    USING (report_type, metric)
WHERE report_type = 'SELLOUT' AND metric <> 'scrapper_rows'
GROUP BY metric
