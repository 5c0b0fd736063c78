-- uses: flagged_days_ungated
SELECT report_type, client, provider, daily, COLUMNS('^scrapper_'),
       if(report_type = 'SELLOUT', '2024/01/31-09:30', '2024/01/31-09:35') AS execution_date
FROM flagged_days_ungated
WHERE feed_has_kpi_outlier
