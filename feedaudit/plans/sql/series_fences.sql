-- uses: day_metrics
SELECT report_type, client, provider, metric, count(*) AS day_count,
       quantile_cont(metric_value, 0.25) AS q1, quantile_cont(metric_value, 0.75) AS q3,
       if(q1 - 3 * (q3 - q1) > 0, q1 - 3 * (q3 - q1), 1) AS lower_fence,
       q3 + 3 * (q3 - q1) AS upper_fence
FROM day_metrics
GROUP BY report_type, client, provider, metric
