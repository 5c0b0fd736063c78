-- uses: findings
SELECT client_id, report_id, provider_id, execution_id, daily_id, COLUMNS('^scrapper_')::DOUBLE
FROM findings
WHERE mapped
