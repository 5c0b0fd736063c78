-- uses: feed_rows, tested_metrics
WITH totals AS (
    SELECT awaited, audit_date, report_type, client, provider, daily,
           coalesce(sum(COLUMNS('^scrapper_')), 0), count(*) AS scrapper_rows
    FROM feed_rows
    JOIN (
        SELECT DATE '2024-01-08' + n::INT AS audit_date,
               unnest(['nothing', 'rows', 'rows and runs']) AS awaited
        FROM range(24) t (n)
    ) ON audit_date - report_start_date BETWEEN 1 AND 21
      OR audit_date - report_end_date BETWEEN 1 AND 21
    WHERE daily IS NOT NULL
      AND (awaited = 'nothing' OR loaded_at <= audit_date + TIME '09:30:00')
      AND (awaited <> 'rows and runs' OR (finished_at > audit_date + TIME '09:30:00') IS NOT TRUE)
    GROUP BY ALL
), quartiles AS (
    SELECT *, quantile_cont(x, 0.25) OVER series AS q1, quantile_cont(x, 0.75) OVER series AS q3
    FROM (UNPIVOT totals ON COLUMNS('^scrapper_') INTO NAME metric VALUE x)
    JOIN tested_metrics USING (report_type, metric)
    WINDOW series AS (PARTITION BY awaited, audit_date, report_type, client, provider, metric)
), outliers AS (
    SELECT * FROM quartiles
    WHERE x < if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) OR x > q3 + 3 * (q3 - q1)
    QUALIFY bool_or(metric <> 'scrapper_rows')
        OVER (PARTITION BY awaited, audit_date, report_type, client, provider)
)
SELECT * FROM totals
SEMI JOIN outliers USING (awaited, audit_date, report_type, client, provider, daily)
