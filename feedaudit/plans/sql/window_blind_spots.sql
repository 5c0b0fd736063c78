-- uses: feed_rows
SELECT report_type, client, provider, run_id,
       CASE WHEN report_start_date IS NULL OR report_end_date IS NULL THEN 'missing_date'
            WHEN report_start_date < DATE '2024-01-10' AND report_end_date > DATE '2024-01-30'
                THEN 'spans_window'
            ELSE 'other_dates' END AS reason,
       count(*) AS row_count, count(DISTINCT daily) AS day_count,
       coalesce(sum(quantity), 0) AS quantity
FROM feed_rows
WHERE NOT selected AND daily BETWEEN DATE '2024-01-10' AND DATE '2024-01-30'
GROUP BY ALL
