-- uses: active_feeds, runs_in_window, daily_totals
WITH expected AS (
    SELECT report_type, client, provider, DATE '2024-01-10' + unnest(range(21))::INT AS daily
    FROM active_feeds
)
SELECT e.*,
       EXISTS (FROM runs_in_window r
               WHERE r.report_type = e.report_type AND r.client = e.client
                 AND r.provider = e.provider
                 AND e.daily BETWEEN report_start_date AND report_end_date) AS was_requested
FROM expected e ANTI JOIN daily_totals USING (report_type, client, provider, daily)
