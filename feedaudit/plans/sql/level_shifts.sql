-- uses: history_totals
WITH trial_rows AS (
    SELECT report_type, client, provider,
           try_strptime(trim(t.daily, ' '), '%Y/%m/%d')::DATE AS day,
           if(report_type = 'SELLOUT', pos_qty, curr_on_hand_qty) AS x
    FROM trial_detail t
    WHERE report_type IN ('SELLOUT', 'INVENTORY') AND NOT contains(t.daily, '0000')
      AND regexp_full_match(t.daily, ' *[0-9]{4}/[0-9]{2}/[0-9]{2} *')
), days AS (
    SELECT *, row_number() OVER in_order AS n, lead(x) OVER in_order AS next_x
    FROM (
        SELECT [report_type, client, provider] AS feed, day, sum(if(isfinite(x), x, 0)) AS x
        FROM (
            FROM trial_rows WHERE day IS NOT NULL
            UNION ALL
            SELECT report_type, client, provider, daily, quantity FROM history_totals
        )
        GROUP BY ALL
    )
    WINDOW in_order AS (PARTITION BY feed ORDER BY day)
), tested AS (
    SELECT *, q[3] + 3 * (q[3] - q[1]) AS high,
           least(if(q[1] - 3 * (q[3] - q[1]) > 0, q[1] - 3 * (q[3] - q[1]), 1), q[2]) AS low,
           CASE WHEN x > high THEN 'up' WHEN x < low THEN 'down' END AS direction
    FROM (
        SELECT d.*, quantile_cont(b.x, [0.25, 0.5, 0.75]) AS q
        FROM days d JOIN days b ON d.feed = b.feed AND d.day - b.day BETWEEN 1 AND 21
        GROUP BY ALL
        HAVING count(*) >= 7
    )
), levels AS (
    SELECT d.feed, d.n, median(e.x) AS level
    FROM days d JOIN days e ON d.feed = e.feed AND e.n - d.n BETWEEN 0 AND 6
    GROUP BY ALL
    HAVING count(*) = 7
), starts AS (
    SELECT t.feed, t.day, t.n, direction, q[2] AS old_level, arg_min(level, l.n) AS new_level
    FROM tested t JOIN levels l ON l.feed = t.feed AND l.n >= t.n
    WHERE direction IS NOT NULL
    GROUP BY ALL
    HAVING bool_and(if(direction = 'up', least(next_x, level) > high, greatest(next_x, level) < low))
)
SELECT feed[1] AS report_type, feed[2] AS client, feed[3] AS provider, day AS shift_day, direction,
       old_level, new_level,
       (SELECT count(*) FROM tested t
        WHERE t.feed = s.feed AND t.direction = s.direction AND t.n - s.n BETWEEN 0 AND 6)
           AS outlier_days
FROM starts s
WHERE NOT EXISTS (
    FROM starts e
    WHERE e.feed = s.feed AND e.direction = s.direction AND s.day - e.day BETWEEN 1 AND 21
)
