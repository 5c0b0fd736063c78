-- uses: judged_days
WITH RECURSIVE peeling AS (
    SELECT report_type, client, provider, daily, 0 AS removed_in_round, quantity,
           '-inf'::DOUBLE AS lower_fence, 'inf'::DOUBLE AS upper_fence, true AS feed_changed
    FROM judged_days
    UNION ALL
    SELECT *, bool_or(quantity NOT BETWEEN low AND high)
                  OVER (PARTITION BY report_type, client, provider)
    FROM (
        SELECT report_type, client, provider, daily, removed_in_round + 1, quantity,
               if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) AS low, q3 + 3 * (q3 - q1) AS high
        FROM (
            SELECT *, quantile_cont(quantity, 0.25) OVER feed AS q1,
                   quantile_cont(quantity, 0.75) OVER feed AS q3
            FROM peeling
            WHERE feed_changed AND quantity BETWEEN lower_fence AND upper_fence
            WINDOW feed AS (PARTITION BY report_type, client, provider)
        )
    )
)
SELECT * EXCLUDE (feed_changed) FROM peeling WHERE quantity NOT BETWEEN lower_fence AND upper_fence
