-- uses: feed_rows, judged_days
WITH numbered AS (
    SELECT report_type, client, provider, daily, quantity,
           row_number() OVER (PARTITION BY report_type, client, provider, daily, store, product,
                                           quantity, scrapper_pos_sales) AS copy_number
    FROM feed_rows
    WHERE selected
)
SELECT report_type, client, provider, daily, count(*) AS row_count,
       count(*) FILTER (copy_number = 1) AS distinct_rows, max(copy_number) AS max_copies,
       coalesce(sum(n.quantity) FILTER (copy_number > 1), 0) AS surplus_quantity, flagged
FROM numbered n JOIN judged_days USING (report_type, client, provider, daily)
GROUP BY ALL
HAVING max_copies > 1
