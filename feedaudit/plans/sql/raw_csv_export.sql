-- uses: feed_rows
SELECT report_type, nullif(day_text, '') AS daily, COLUMNS('^scrapper_')
FROM feed_rows
WHERE selected
