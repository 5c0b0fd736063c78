-- uses: broken_fences, flagged_days
SELECT report_type, client, provider, daily, metric, metric_value, direction,
       if(direction = 'low', lower_fence, upper_fence) AS fence, config_report_id
FROM broken_fences
JOIN flagged_days USING (report_type, client, provider, daily)
JOIN feed_registry USING (report_type, client, provider)
