-- uses: judged_days, rescrape_rows
WITH checked AS (
    SELECT report_type, provider, flagged, abs(quantity - truth) > 0.2 * abs(truth) AS faulty
    FROM judged_days
    JOIN (
        SELECT report_type, client, provider, daily, coalesce(sum(quantity), 0) AS truth
        FROM rescrape_rows
        WHERE is_highest
        GROUP BY ALL
    ) USING (report_type, client, provider, daily)
)
SELECT report_type, provider, count(*) AS checked_days,
       count(*) FILTER (flagged AND faulty) AS caught_days,
       count(*) FILTER (flagged AND NOT faulty) AS false_alarms,
       count(*) FILTER (faulty AND NOT flagged) AS missed_days,
       avg(faulty::INT) FILTER (flagged) AS flag_precision,
       avg(flagged::INT) FILTER (faulty) AS flag_recall
FROM checked
GROUP BY ALL
