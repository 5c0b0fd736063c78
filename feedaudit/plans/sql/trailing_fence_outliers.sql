-- uses: history_totals
WITH baselines AS (
    SELECT d.report_type, d.client, d.provider, d.daily, d.quantity, count(*) AS baseline_days,
           quantile_cont(b.quantity, 0.25) AS q1, quantile_cont(b.quantity, 0.75) AS q3
    FROM history_totals d JOIN history_totals b USING (report_type, client, provider)
    WHERE d.daily - b.daily BETWEEN 1 AND 21
    GROUP BY ALL
)
SELECT * EXCLUDE (q1, q3), if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) AS lower_fence,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM baselines
WHERE baseline_days >= 7 AND (quantity < lower_fence OR quantity > upper_fence)
