-- uses: feed_rows, flagged_days
SELECT report_type, client, provider, daily, run_id, count(*) AS row_count,
       coalesce(sum(quantity), 0) AS quantity, finished_at,
       count(*) OVER (PARTITION BY report_type, client, provider, daily) AS runs_on_day
FROM feed_rows SEMI JOIN flagged_days USING (report_type, client, provider, daily)
WHERE selected
GROUP BY report_type, client, provider, daily, run_id, finished_at
