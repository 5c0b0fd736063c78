-- uses: detail_rows, feed_runs
SELECT * FROM feed_runs JOIN detail_rows USING (report_type, client, run_id)
