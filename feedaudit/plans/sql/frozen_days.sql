-- uses: feed_rows
WITH days AS (
    SELECT report_type, client, provider, daily, count(*) AS row_count,
           coalesce(sum(quantity), 0) AS quantity,
           list_sort(list((store, product, quantity, scrapper_pos_sales))) AS contents
    FROM feed_rows
    WHERE selected
    GROUP BY ALL
)
SELECT today.* EXCLUDE (contents)
FROM days today JOIN days yesterday USING (report_type, client, provider)
WHERE today.daily = yesterday.daily + 1 AND today.quantity <> 0
  AND today.contents IS NOT DISTINCT FROM yesterday.contents
