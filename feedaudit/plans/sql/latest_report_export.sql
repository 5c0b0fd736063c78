-- uses: published_report
SELECT client_id, provider_id, daily, sum(COLUMNS('^scrapper_'))
FROM published_report
WHERE execution_id = (SELECT max(execution_id) FROM stored_indicators)
GROUP BY ALL
