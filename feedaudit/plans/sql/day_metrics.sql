-- uses: daily_totals, tested_metrics
SELECT *
FROM (UNPIVOT daily_totals ON COLUMNS('^scrapper_') INTO NAME metric VALUE metric_value)
JOIN tested_metrics USING (report_type, metric)
