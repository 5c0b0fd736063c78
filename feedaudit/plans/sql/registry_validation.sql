WITH roster AS (
    SELECT upper(trim(client, ' ')) AS name, count(client_id) AS ids FROM client_roster GROUP BY 1
), verdicts AS (
    SELECT report_type, client, provider,
           name IS NULL AS unknown_client,
           ids = 0 AS no_client_id,
           provider NOT IN (SELECT provider FROM provider_ids) AS unknown_provider,
           report_type NOT IN (SELECT report_type FROM report_ids) AS unknown_report_type,
           config_report_id IS NULL AS no_config,
           count(config_report_id) OVER (PARTITION BY client, config_report_id) > 1
               AS shared_config,
           config_report_id IS NOT NULL
               AND NOT EXISTS (FROM scrape_runs r
                               WHERE r.client = f.client
                                 AND r.config_report_id = f.config_report_id)
               AS no_runs,
           length(client) > 50 OR length(provider) > 50 OR length(report_type) > 50 AS long_name
    FROM feed_registry f LEFT JOIN roster ON name = client
)
SELECT * EXCLUDE (applies)
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (report_type, client, provider))
    INTO NAME problem VALUE applies
)
WHERE applies
