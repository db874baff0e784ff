-- uses: master_orders
WITH cells AS (
    SELECT 'master_orders' AS model,
           unnest(['order_date', 'payment_method', 'discount_percentage', 'final_price_gbp']) AS column_name,
           source_loaded_at AS loaded_at,
           unnest([order_date IS NULL, payment_method IS NULL, discount_percentage IS NULL,
                   final_price_gbp IS NULL]) AS is_null
    FROM master_orders
    UNION ALL
    SELECT 'master_users', 'first_purchase_date', last_loaded_at, first_purchase_date IS NULL FROM master_users
    UNION ALL
    SELECT 'master_products', 'first_sold_date', max(loaded_at), min(purchase_date) IS NULL
    FROM staging_transactions GROUP BY product_id, category
), days AS (
    SELECT model, column_name, loaded_at::DATE AS load_day, count(*) AS n, count(*) FILTER (is_null) AS gaps
    FROM cells GROUP BY ALL
), pairs AS (
    SELECT *, lag(n) OVER by_day AS n_before, lag(gaps) OVER by_day AS gaps_before
    FROM days WINDOW by_day AS (PARTITION BY model, column_name ORDER BY load_day)
)
SELECT model, column_name, load_day, n AS row_count, gaps / n AS null_rate,
       null_rate - gaps_before / n_before AS drift,
       CASE WHEN drift IS NULL THEN 'no_baseline'
            WHEN 20 * abs(gaps * n_before - gaps_before * n) > n * n_before THEN 'error'
            WHEN 100 * abs(gaps * n_before - gaps_before * n) > n * n_before THEN 'warn' ELSE 'pass' END AS status
FROM pairs
