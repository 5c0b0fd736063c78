-- uses: detail_rows
WITH verdicts AS (
    SELECT client, id AS run_id,
           report_start_date IS NULL AS no_start_date,
           report_end_date IS NULL AS no_end_date,
           report_start_date > report_end_date AS reversed_dates,
           finished_at IS NULL AS unfinished,
           NOT EXISTS (FROM feed_registry f
                       WHERE f.client = r.client AND f.config_report_id = r.config_report_id)
               AS unregistered,
           NOT EXISTS (FROM detail_rows d WHERE d.client = r.client AND d.run_id = r.id) AS no_rows
    FROM scrape_runs r
)
SELECT client, run_id, problem
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (client, run_id)) INTO NAME problem VALUE applies)
WHERE applies
