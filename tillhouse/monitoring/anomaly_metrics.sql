-- uses: staging_transactions
WITH calendar AS (
    SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE AS load_day
    FROM staging_transactions
)
SELECT load_day, count(loaded_at) AS row_count, count(DISTINCT loaded_at) AS load_count,
       100 * (row_count - count(purchase_date)) / nullif(row_count, 0) AS null_date_pct,
       100 * (row_count - count(payment_method)) / nullif(row_count, 0) AS null_payment_pct,
       100 * (row_count - count(discount_percentage)) / nullif(row_count, 0) AS null_discount_pct,
       max(max(loaded_at)) OVER (ORDER BY load_day) AS newest_loaded_at
FROM calendar LEFT JOIN staging_transactions ON load_day = loaded_at::DATE
GROUP BY load_day
