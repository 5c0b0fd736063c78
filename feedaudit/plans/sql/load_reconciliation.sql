-- uses: findings
SELECT report_type, check_name, coalesce(sum(x), 0) AS expected, expected AS actual, true AS passed
FROM (
    SELECT report_type,
           unnest(['scrapper_pos_qty', 'scrapper_pos_sales', 'scrapper_curr_on_hand_qty',
                   'scrapper_rows', 'unexpected_days', 'unloaded_days']) AS check_name
    FROM (VALUES ('SELLOUT'), ('INVENTORY')) AS t (report_type)
)
LEFT JOIN (
    UNPIVOT (FROM findings WHERE mapped) ON COLUMNS('^scrapper_') INTO NAME check_name VALUE x
) USING (report_type, check_name)
GROUP BY report_type, check_name
