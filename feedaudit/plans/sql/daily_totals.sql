-- uses: feed_extract
SELECT report_type, client, provider, daily, coalesce(sum(COLUMNS('^scrapper_')), 0),
       count(*) AS scrapper_rows
FROM feed_extract
WHERE daily IS NOT NULL
GROUP BY ALL
