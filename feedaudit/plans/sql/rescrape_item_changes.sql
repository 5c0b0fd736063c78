-- uses: feed_rows, rescrape_rows, regenerate_days
WITH old_items AS (
    SELECT report_type, client, provider, daily, store, upper(trim(product, ' ')) AS item,
           coalesce(sum(quantity), 0) AS was
    FROM feed_rows
    WHERE selected
    GROUP BY ALL
), new_items AS (
    SELECT report_type, client, provider, daily, store, upper(trim(product, ' ')) AS item,
           coalesce(sum(quantity), 0) AS now
    FROM rescrape_rows
    WHERE is_highest
    GROUP BY ALL
), items AS (
    FROM old_items FULL JOIN new_items USING (report_type, client, provider, daily, store, item)
)
SELECT report_type, client, provider, daily,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN was = now THEN 'same' WHEN was = 2 * now THEN 'was_doubled'
            WHEN was > now THEN 'was_higher' ELSE 'was_lower' END AS change_type,
       count(*) AS item_count, coalesce(sum(was), 0) AS old_quantity,
       coalesce(sum(now), 0) AS new_quantity
FROM items JOIN regenerate_days USING (report_type, client, provider, daily)
WHERE origin = 'rescraped' AND store IS NOT NULL AND item IS NOT NULL
GROUP BY ALL
