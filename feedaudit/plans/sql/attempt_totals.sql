-- uses: rescrape_rows
SELECT report_type, client, provider, daily, attempt, is_highest,
       coalesce(sum(COLUMNS('^scrapper_')), 0), count(*) AS scrapper_rows
FROM rescrape_rows
GROUP BY ALL
