-- uses: judged_days, attempt_totals, series_fences
WITH verdicts AS (
    SELECT report_type, client, provider, daily, attempt,
           max(x) FILTER (metric LIKE '%qty') AS new_quantity,
           (max(x) FILTER (metric = 'scrapper_rows'))::BIGINT AS new_rows,
           if(bool_and(x BETWEEN lower_fence AND upper_fence), 'repaired', 'still_outside')
               AS verdict
    FROM (UNPIVOT attempt_totals ON COLUMNS('^scrapper_') INTO NAME metric VALUE x)
    JOIN series_fences USING (report_type, client, provider, metric)
    WHERE is_highest
    GROUP BY ALL
)
SELECT report_type, client, provider, daily, quantity AS old_quantity, scrapper_rows AS old_rows,
       attempt, new_quantity, new_rows, coalesce(verdict, 'not_rescraped') AS outcome
FROM judged_days LEFT JOIN verdicts USING (report_type, client, provider, daily)
WHERE flagged
