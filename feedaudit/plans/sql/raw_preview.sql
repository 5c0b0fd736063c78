-- uses: feed_extract
SELECT (row_number() OVER (
            ORDER BY daily NULLS LAST, scrapper_pos_qty NULLS LAST, scrapper_pos_sales NULLS LAST
       ))::INT AS position,
       daily, scrapper_pos_qty, scrapper_pos_sales
FROM feed_extract
WHERE report_type = 'SELLOUT'
QUALIFY position <= 10
