-- uses: fact_indicators, day_dimension_upsert, name_dimensions_upsert
SELECT 'indicators' AS table_name, (SELECT count(*) FROM stored_indicators) AS rows_before,
       count(*) + (SELECT count(*) FROM fact_indicators) AS rows_after
FROM stored_indicators ANTI JOIN fact_indicators USING (execution_id, report_id)
UNION ALL
SELECT 'daily', count(*) FILTER (NOT is_new), count(*) FROM day_dimension_upsert
UNION ALL
SELECT table_name, count(id) FILTER (NOT is_new), count(id)
FROM (VALUES ('clients'), ('providers'), ('reports')) AS t (table_name)
LEFT JOIN name_dimensions_upsert USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'executions', 0, count(DISTINCT execution_id) FROM fact_indicators
