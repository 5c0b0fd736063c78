-- uses: detail_rows
SELECT report_type, d.client,
       CASE WHEN day_text IS NULL THEN 'no_day'
            WHEN daily IS NULL THEN 'bad_day'
            WHEN r.id IS NULL THEN 'unknown_run'
            WHEN daily < report_start_date OR daily > report_end_date THEN 'day_outside_run'
            WHEN quantity IS NULL THEN 'bad_measure'
            WHEN report_type = 'SELLOUT' AND scrapper_pos_sales IS NULL THEN 'bad_measure'
            ELSE 'ok' END AS status,
       count(*) AS row_count
FROM detail_rows d LEFT JOIN scrape_runs r ON r.client = d.client AND r.id = d.run_id
GROUP BY ALL
