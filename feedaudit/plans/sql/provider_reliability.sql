-- uses: judged_days
SELECT *, (rank() OVER (PARTITION BY report_type ORDER BY flagged_share DESC))::INT AS worst_rank
FROM (
    SELECT report_type, provider, count(DISTINCT client) AS feed_count, count(*) AS day_count,
           count(DISTINCT client) FILTER (flagged) AS flagged_feed_count,
           count(*) FILTER (flagged) AS flagged_day_count,
           flagged_day_count / day_count AS flagged_share
    FROM judged_days
    GROUP BY report_type, provider
)
