-- uses: staging_transactions
SELECT loaded_at::DATE AS load_day, count(*) AS order_rows,
       count(*) FILTER (user_seen >= loaded_at::DATE + INTERVAL 19 HOUR) AS orphan_rows,
       orphan_rows / order_rows AS orphan_rate,
       CASE WHEN orphan_rows * 10 > order_rows THEN 'error' WHEN orphan_rows * 20 > order_rows THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT *, min(loaded_at) OVER (PARTITION BY user_id) AS user_seen FROM staging_transactions)
GROUP BY load_day
