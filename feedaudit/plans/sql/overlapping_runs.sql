SELECT client, config_report_id, a.id AS first_run_id, b.id AS second_run_id,
       greatest(a.report_start_date, b.report_start_date) AS overlap_start,
       least(a.report_end_date, b.report_end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM scrape_runs a JOIN scrape_runs b USING (client, config_report_id)
WHERE a.id < b.id AND overlap_start <= overlap_end
  AND a.finished_at IS NOT NULL AND a.report_start_date <= a.report_end_date
  AND b.finished_at IS NOT NULL AND b.report_start_date <= b.report_end_date
