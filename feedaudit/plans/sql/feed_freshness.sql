-- uses: active_feeds, feed_rows
SELECT report_type, client, provider, max(daily) AS latest_day, max(loaded_at) AS last_loaded_at,
       (DATE '2024-01-30' - max(daily))::INT AS days_behind
FROM active_feeds
LEFT JOIN (
    FROM feed_rows WHERE loaded_at <= TIMESTAMP '2024-01-31 09:30:00' AND daily <= DATE '2024-01-30'
) USING (report_type, client, provider)
GROUP BY ALL
