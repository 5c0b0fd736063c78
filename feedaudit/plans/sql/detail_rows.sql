SELECT report_type, client, historical_execution_result_id AS run_id, d.daily AS day_text,
       CASE WHEN regexp_full_match(d.daily, ' *[0-9]{4}/[0-9]{2}/[0-9]{2} *')
             AND NOT contains(d.daily, '0000')
            THEN try_strptime(trim(d.daily, ' '), '%Y/%m/%d')::DATE END AS daily,
       store, product, loaded_at,
       CASE WHEN isfinite(pos_qty) THEN pos_qty END AS scrapper_pos_qty,
       CASE WHEN isfinite(pos_sales) THEN pos_sales END AS scrapper_pos_sales,
       CASE WHEN isfinite(curr_on_hand_qty) THEN curr_on_hand_qty END AS scrapper_curr_on_hand_qty,
       coalesce(scrapper_pos_qty, scrapper_curr_on_hand_qty) AS quantity
FROM (
    SELECT 'SELLOUT' AS report_type, * FROM sellout_detail
    UNION ALL BY NAME
    SELECT 'INVENTORY' AS report_type, * FROM inventory_detail
) d
