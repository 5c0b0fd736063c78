-- uses: retry_duplicate_repair
WITH facts AS (
    SELECT execution_id, report_id, id IN (SELECT id FROM retry_duplicate_repair) AS original,
           daily_id IN (SELECT daily_id FROM stored_days) AS visible,
           if(isfinite(COLUMNS('^scrapper_')), COLUMNS('^scrapper_'), 0)
    FROM stored_indicators
)
SELECT execution_id, report_id, check_name, sum(if(original, x, 0)) AS expected,
       sum(if(visible, x, 0)) AS actual,
       abs(actual - expected) <= greatest(0.2 * abs(expected), 1e-12) AS passed
FROM (UNPIVOT facts ON COLUMNS('^scrapper_') INTO NAME check_name VALUE x)
GROUP BY execution_id, report_id, check_name
