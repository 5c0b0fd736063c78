-- uses: daily_totals, flagged_days
SELECT t.*, t.scrapper_pos_qty + t.scrapper_curr_on_hand_qty AS quantity,
       f.execution_date IS NOT NULL AS flagged
FROM daily_totals t LEFT JOIN flagged_days f USING (report_type, client, provider, daily)
