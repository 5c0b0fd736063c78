-- uses: feed_rows
SELECT report_type, client, provider, run_id, daily, store, product, COLUMNS('^scrapper_')
FROM feed_rows
WHERE selected
