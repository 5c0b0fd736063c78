-- uses: flagged_days, missing_days
WITH needed AS (
    SELECT report_type, client, provider, daily, true AS flagged FROM flagged_days
    UNION ALL
    SELECT report_type, client, provider, daily, false FROM missing_days WHERE was_requested
), steps AS (
    SELECT *,
           daily - lag(daily) OVER (PARTITION BY report_type, client, provider ORDER BY daily)
               AS gap
    FROM needed
), stretches AS (
    SELECT *, count(*) FILTER (gap > 1)
                  OVER (PARTITION BY report_type, client, provider ORDER BY daily) AS stretch
    FROM steps
)
SELECT report_type, client, provider, config_report_id, min(daily) AS report_start_date,
       max(daily) AS report_end_date, count(*) FILTER (flagged) AS flagged_day_count,
       count(*) FILTER (NOT flagged) AS missing_day_count
FROM stretches JOIN feed_registry USING (report_type, client, provider)
GROUP BY report_type, client, provider, config_report_id, stretch
