-- uses: findings
SELECT *, false AS is_new FROM stored_days
UNION
SELECT daily_id, strftime(daily, '%Y/%m/%d'), year(daily)::INT, month(daily)::INT, day(daily)::INT,
       true
FROM findings ANTI JOIN stored_days USING (daily_id)
WHERE mapped
