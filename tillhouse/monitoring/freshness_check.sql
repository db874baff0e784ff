-- uses: staging_transactions
WITH seen AS (
    SELECT loaded_at AS newest_loaded_at,
           max(max(purchase_date) FILTER (purchase_date <= loaded_at::DATE)) OVER (ORDER BY loaded_at)
               AS newest_order_date
    FROM staging_transactions GROUP BY loaded_at
)
SELECT check_time, newest_loaded_at, date_sub('second', newest_loaded_at, check_time) AS load_age_seconds,
       CASE WHEN load_age_seconds <= 7200 THEN 'pass' WHEN load_age_seconds <= 21600 THEN 'warn'
            ELSE 'error' END AS load_status,
       newest_order_date, (check_time::DATE - newest_order_date)::INTEGER AS order_age_days,
       CASE WHEN order_age_days <= 1 THEN 'pass' WHEN order_age_days <= 2 THEN 'warn'
            ELSE 'error' END AS order_date_status
FROM generate_series(TIMESTAMP '2024-01-01 01:00:00', TIMESTAMP '2025-01-01', INTERVAL 1 HOUR) checks(check_time)
ASOF LEFT JOIN seen ON check_time >= newest_loaded_at
