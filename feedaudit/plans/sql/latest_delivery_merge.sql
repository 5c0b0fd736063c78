-- uses: feed_rows
SELECT report_type, client, provider, daily, store, upper(trim(r.product, ' ')) AS product, run_id,
       loaded_at, COLUMNS('^scrapper_')
FROM feed_rows r
WHERE daily IS NOT NULL AND store IS NOT NULL AND r.product IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY report_type, client, provider, daily, store, upper(trim(r.product, ' '))
    ORDER BY loaded_at DESC, run_id DESC, quantity DESC NULLS LAST,
             scrapper_pos_sales DESC NULLS LAST
) = 1
