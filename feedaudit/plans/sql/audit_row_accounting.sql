-- uses: detail_rows, feed_runs
SELECT report_type, client,
       CASE WHEN NOT EXISTS (FROM scrape_runs r WHERE r.client = d.client AND r.id = d.run_id)
                THEN 'unknown_run'
            WHEN selected IS NULL THEN 'no_audited_feed'
            WHEN NOT selected THEN 'run_not_in_window'
            WHEN daily IS NULL THEN 'unusable_day'
            ELSE 'audited' END AS fate,
       count(*) AS row_count
FROM detail_rows d
LEFT JOIN (
    SELECT report_type, client, run_id, bool_or(selected) AS selected FROM feed_runs GROUP BY ALL
) USING (report_type, client, run_id)
GROUP BY 1, 2, 3
