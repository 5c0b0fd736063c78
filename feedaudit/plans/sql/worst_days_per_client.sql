-- uses: judged_days
WITH days AS (
    SELECT *, median(scrapper_pos_sales) OVER (PARTITION BY client, provider) AS usual_sales,
           scrapper_pos_sales - usual_sales AS excess_sales
    FROM judged_days
    WHERE report_type = 'SELLOUT'
)
SELECT client,
       (row_number() OVER (
            PARTITION BY client ORDER BY abs(excess_sales) DESC, provider, daily
       ))::INT AS position,
       provider, daily, scrapper_pos_sales, usual_sales, excess_sales
FROM days
WHERE flagged
QUALIFY position <= 5
