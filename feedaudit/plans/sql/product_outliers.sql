-- uses: feed_rows, judged_days
WITH totals AS (
    SELECT report_type, client, provider, upper(trim(product, ' ')) AS product, daily,
           coalesce(sum(quantity), 0) AS quantity
    FROM feed_rows
    WHERE selected AND daily IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
), quartiles AS (
    SELECT *, quantile_cont(quantity, 0.25) OVER series AS q1,
           quantile_cont(quantity, 0.75) OVER series AS q3
    FROM totals
    WINDOW series AS (PARTITION BY report_type, client, provider, product)
)
SELECT p.* EXCLUDE (q1, q3), if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) AS lower_fence,
       q3 + 3 * (q3 - q1) AS upper_fence, flagged AS day_flagged
FROM quartiles p JOIN judged_days USING (report_type, client, provider, daily)
WHERE p.quantity < lower_fence OR p.quantity > upper_fence
