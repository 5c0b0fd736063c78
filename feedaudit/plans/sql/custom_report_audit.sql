WITH shipments AS (
    SELECT l_suppkey, l_shipdate::DATE AS daily, l_quantity AS quantity, l_extendedprice AS gross,
           l_extendedprice * (1 - l_discount) AS net
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
), totals AS (
    SELECT l_suppkey, daily,
           coalesce(sum(quantity) FILTER (isfinite(quantity)), 0) AS quantity,
           coalesce(sum(gross) FILTER (isfinite(gross)), 0) AS gross,
           coalesce(sum(net) FILTER (isfinite(net)), 0) AS net,
           count(*) AS row_count
    FROM shipments
    GROUP BY ALL
), quartiles AS (
    SELECT *, quantile_cont(x, 0.25) OVER series AS q1, quantile_cont(x, 0.75) OVER series AS q3
    FROM (UNPIVOT totals ON quantity, gross, net, row_count INTO NAME metric VALUE x)
    WINDOW series AS (PARTITION BY l_suppkey, metric)
), outliers AS (
    SELECT * FROM quartiles
    WHERE x < if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) OR x > q3 + 3 * (q3 - q1)
)
SELECT * FROM totals SEMI JOIN outliers USING (l_suppkey, daily)
WHERE l_suppkey IN (SELECT l_suppkey FROM outliers WHERE metric <> 'row_count')
