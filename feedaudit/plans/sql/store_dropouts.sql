-- uses: feed_rows, daily_totals, flagged_days
WITH stores AS (
    SELECT report_type, client, provider, store, list(DISTINCT daily) AS present_on,
           count(DISTINCT daily) AS days_present, coalesce(sum(quantity), 0) AS quantity
    FROM feed_rows
    WHERE selected AND daily IS NOT NULL AND store IS NOT NULL
    GROUP BY ALL
), feeds AS (
    SELECT report_type, client, provider, count(*) AS days FROM daily_totals GROUP BY ALL
)
SELECT report_type, client, provider, daily, store, days_present,
       quantity / days_present AS usual_quantity
FROM stores
JOIN feeds USING (report_type, client, provider)
JOIN flagged_days USING (report_type, client, provider)
WHERE days_present > days / 2 AND NOT list_contains(present_on, daily)
