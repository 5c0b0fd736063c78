-- uses: history_totals
WITH baselines AS (
    SELECT report_type, client, provider, daily, isodow(daily)::INT AS weekday, quantity,
           count(*) OVER series AS baseline_days,
           quantile_cont(quantity, 0.25) OVER series AS q1,
           quantile_cont(quantity, 0.75) OVER series AS q3
    FROM history_totals
    WINDOW series AS (PARTITION BY report_type, client, provider, isodow(daily))
)
SELECT * EXCLUDE (q1, q3), if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) AS lower_fence,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM baselines
WHERE quantity < lower_fence OR quantity > upper_fence
