-- uses: feed_rows
SELECT report_type, client, provider, daily, coalesce(sum(quantity), 0) AS quantity,
       count(*) AS scrapper_rows
FROM feed_rows
WHERE daily IS NOT NULL
GROUP BY ALL
