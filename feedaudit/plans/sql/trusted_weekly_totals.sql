-- uses: judged_days
SELECT client, provider, date_trunc('week', daily)::DATE AS week_start,
       count(*) FILTER (NOT flagged) AS trusted_days, count(*) FILTER (flagged) AS withheld_days,
       sum(if(flagged, 0, scrapper_pos_qty)) AS pos_qty,
       sum(if(flagged, 0, scrapper_pos_sales)) AS pos_sales,
       sum(if(flagged, scrapper_pos_sales, 0)) AS withheld_sales
FROM judged_days
WHERE report_type = 'SELLOUT'
GROUP BY ALL
