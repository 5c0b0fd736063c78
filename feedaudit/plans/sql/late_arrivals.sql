-- uses: feed_rows
WITH delays AS (
    SELECT report_type, client, provider,
           epoch_us(loaded_at) - epoch_us(daily + 1 + TIME '09:30:00') AS overdue,
           if(overdue > 0, (overdue - 1) // 86400000000 + 1, 0)::INT AS delay
    FROM feed_rows
    WHERE daily IS NOT NULL
)
SELECT report_type, client, provider, count(*) AS row_count,
       count(*) FILTER (delay > 0) AS late_rows, max(delay) AS max_delay_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay_days
FROM delays
GROUP BY ALL
