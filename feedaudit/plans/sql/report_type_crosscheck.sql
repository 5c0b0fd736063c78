-- uses: active_feeds, flagged_days, judged_days
WITH sides AS (
    SELECT client, provider, daily, report_type, quantity,
           CASE flagged WHEN true THEN 'flagged' WHEN false THEN 'ok' ELSE 'no_rows' END AS status
    FROM (SELECT DISTINCT client, provider, daily FROM flagged_days)
    JOIN active_feeds USING (client, provider)
    LEFT JOIN judged_days USING (report_type, client, provider, daily)
)
SELECT client, provider, daily,
       coalesce(max(status) FILTER (report_type = 'SELLOUT'), 'no_feed') AS sellout_status,
       coalesce(max(status) FILTER (report_type = 'INVENTORY'), 'no_feed') AS inventory_status,
       max(quantity) FILTER (report_type = 'SELLOUT') AS scrapper_pos_qty,
       max(quantity) FILTER (report_type = 'INVENTORY') AS scrapper_curr_on_hand_qty
FROM sides
GROUP BY ALL
