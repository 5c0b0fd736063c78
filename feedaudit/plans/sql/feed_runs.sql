-- uses: active_feeds
SELECT report_type, client, provider, id AS run_id, report_start_date, report_end_date, finished_at,
       coalesce(report_start_date BETWEEN DATE '2024-01-10' AND DATE '2024-01-30'
                OR report_end_date BETWEEN DATE '2024-01-10' AND DATE '2024-01-30',
                false) AS selected
FROM active_feeds JOIN scrape_runs USING (client, config_report_id)
