-- uses: detail_rows, feed_extract, flagged_days
WITH doomed AS (
    SELECT DISTINCT report_type, client, run_id, daily, true AS deleted
    FROM feed_extract SEMI JOIN flagged_days USING (report_type, client, provider, daily)
)
SELECT report_type, client, count(*) AS rows_before, count(deleted) AS rows_deleted,
       count(*) - count(deleted) AS rows_after
FROM detail_rows LEFT JOIN doomed USING (report_type, client, run_id, daily)
GROUP BY ALL
