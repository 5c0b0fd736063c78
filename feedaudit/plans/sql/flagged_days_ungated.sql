-- uses: daily_totals, broken_fences
SELECT *,
       bool_or(kpi_outlier) OVER (PARTITION BY report_type, client, provider)
           AS feed_has_kpi_outlier
FROM daily_totals
JOIN (
    SELECT report_type, client, provider, daily,
           bool_or(metric <> 'scrapper_rows') AS kpi_outlier,
           bool_or(metric = 'scrapper_rows') AS rows_outlier
    FROM broken_fences
    GROUP BY ALL
) USING (report_type, client, provider, daily)
