-- uses: feed_rows, tested_metrics
WITH settings AS (
    SELECT *, unnest([true, false]) AS require_kpi_outlier
    FROM (SELECT *, unnest([1.5, 3]::DOUBLE[]) AS multiplier
          FROM (SELECT *, unnest([21, 31]) AS window_days
                FROM (SELECT DISTINCT report_type FROM tested_metrics)))
), totals AS (
    SELECT s AS setting, report_type, client, provider, daily,
           coalesce(sum(COLUMNS('^scrapper_')), 0), count(*) AS scrapper_rows
    FROM feed_rows JOIN settings s USING (report_type)
    WHERE daily IS NOT NULL
      AND (DATE '2024-01-31' - report_start_date BETWEEN 1 AND window_days
           OR DATE '2024-01-31' - report_end_date BETWEEN 1 AND window_days)
    GROUP BY ALL
), quartiles AS (
    SELECT *, quantile_cont(x, 0.25) OVER series AS q1, quantile_cont(x, 0.75) OVER series AS q3,
           setting.multiplier * (q3 - q1) AS reach
    FROM (UNPIVOT totals ON COLUMNS('^scrapper_') INTO NAME metric VALUE x)
    JOIN tested_metrics USING (report_type, metric)
    WINDOW series AS (PARTITION BY setting, client, provider, metric)
), outliers AS (
    SELECT * FROM quartiles
    WHERE x < if(q1 - reach > 0, q1 - reach, 1) OR x > q3 + reach
    QUALIFY NOT setting.require_kpi_outlier
        OR bool_or(metric <> 'scrapper_rows') OVER (PARTITION BY setting, client, provider)
)
SELECT s.*,
       (SELECT count(*) FROM totals WHERE setting = s) AS day_count,
       (SELECT count(DISTINCT (client, provider, daily)) FROM outliers WHERE setting = s)
           AS flagged_day_count,
       (SELECT count(DISTINCT (client, provider)) FROM outliers WHERE setting = s)
           AS flagged_feed_count
FROM settings s
