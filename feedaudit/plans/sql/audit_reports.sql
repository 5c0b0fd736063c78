-- uses: findings, day_dimension_upsert
SELECT report_type, report_id, client_id, provider_id, d.daily,
       sum(COLUMNS('^scrapper_')::DOUBLE)
FROM findings JOIN day_dimension_upsert d USING (daily_id)
WHERE mapped
GROUP BY ALL
