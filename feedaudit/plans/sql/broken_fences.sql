-- uses: day_metrics, series_fences
SELECT report_type, client, provider, daily, metric, metric_value, lower_fence, upper_fence,
       if(metric_value < lower_fence, 'low', 'high') AS direction
FROM day_metrics JOIN series_fences USING (report_type, client, provider, metric)
WHERE metric_value < lower_fence OR metric_value > upper_fence
