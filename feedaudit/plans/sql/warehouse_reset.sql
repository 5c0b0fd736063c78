-- uses: fact_indicators
WITH sizes AS (
    SELECT count(*) AS indicators, count(DISTINCT daily_id) AS daily,
           count(DISTINCT client_id) AS clients, count(DISTINCT provider_id) AS providers,
           count(DISTINCT report_id) AS reports, count(DISTINCT execution_id) AS executions
    FROM fact_indicators
)
SELECT table_name, false AS exists_after_drop, rows_after_reload
FROM (UNPIVOT sizes ON COLUMNS(*) INTO NAME table_name VALUE rows_after_reload)
