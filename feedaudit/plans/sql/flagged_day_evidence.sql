-- uses: feed_extract, flagged_days
SELECT * REPLACE (nullif(store, '') AS store, nullif(product, '') AS product)
FROM feed_extract SEMI JOIN flagged_days USING (report_type, client, provider, daily)
