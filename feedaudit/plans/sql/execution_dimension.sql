SELECT execution_id, strftime(moment, '%Y/%m/%d-%H:%M') AS execution_date,
       year(moment)::INT AS execution_year, month(moment)::INT AS execution_month,
       day(moment)::INT AS execution_day, hour(moment)::INT AS execution_hour,
       minute(moment)::INT AS execution_minute
FROM (
    SELECT DISTINCT execution_id, try_strptime(execution_id::VARCHAR, '%Y%m%d%H%M') AS moment
    FROM stored_indicators
)
WHERE strftime(moment, '%Y%m%d%H%M') = execution_id::VARCHAR
