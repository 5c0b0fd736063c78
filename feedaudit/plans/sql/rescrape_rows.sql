SELECT *,
       attempt = max(attempt) OVER (PARTITION BY report_type, client, provider, daily)
           AS is_highest,
       if(report_type = 'SELLOUT' AND isfinite(pos_qty), pos_qty, NULL) AS scrapper_pos_qty,
       if(report_type = 'SELLOUT' AND isfinite(pos_sales), pos_sales, NULL) AS scrapper_pos_sales,
       if(report_type = 'INVENTORY' AND isfinite(curr_on_hand_qty), curr_on_hand_qty, NULL)
           AS scrapper_curr_on_hand_qty,
       coalesce(scrapper_pos_qty, scrapper_curr_on_hand_qty) AS quantity
FROM (
    SELECT * REPLACE (try_strptime(trim(daily, ' '), '%Y/%m/%d')::DATE AS daily)
    FROM rescrape_detail r
    WHERE regexp_full_match(r.daily, ' *[0-9]{4}/[0-9]{2}/[0-9]{2} *')
      AND NOT contains(r.daily, '0000')
)
WHERE daily IS NOT NULL
