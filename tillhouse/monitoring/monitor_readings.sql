-- What each of four runs reads from the lines loaded before it.
-- uses: staging_transactions, reporting_rate, orphan_rate
WITH runs AS (
    SELECT unnest(['2024-01-05', '2024-07-01', '2025-01-01', '2025-01-03'])::TIMESTAMP AS run_at
), lines AS (
    SELECT *, run_at::DATE - loaded_at::DATE AS age FROM runs JOIN staging_transactions ON loaded_at < run_at
), users AS (
    SELECT run_at, user_id, min(age) AS age, min(purchase_date) AS first_date FROM lines GROUP BY ALL
), products AS (
    SELECT run_at, product_id, category, min(age) AS age, min(purchase_date) AS first_date FROM lines GROUP BY ALL
), fact AS (
    SELECT lines.* FROM lines JOIN products USING (run_at, product_id)
), totals AS (
    SELECT run_at, date_sub('second', max(loaded_at), run_at) AS load_age,
           run_at::DATE - max(purchase_date) FILTER (purchase_date <= loaded_at::DATE) AS order_age,
           count(*) FILTER (age = 1) AS today, count(age) AS ever,
           if(max(age) >= 8, nullif(count(*) FILTER (age BETWEEN 2 AND 8), 0), NULL) AS week
    FROM runs LEFT JOIN lines USING (run_at) GROUP BY run_at
), cells AS (
    SELECT run_at, age,
           'master_orders.' || unnest(['order_date', 'payment_method', 'discount_percentage', 'final_price_gbp']) AS subject,
           unnest([purchase_date IS NULL, payment_method IS NULL, discount_percentage IS NULL, rate IS NULL]) AS is_null
    FROM (SELECT *, (FROM reporting_rate) AS rate FROM fact)
    UNION ALL SELECT run_at, age, 'master_users.first_purchase_date', first_date IS NULL FROM users
    UNION ALL SELECT run_at, age, 'master_products.first_sold_date', first_date IS NULL FROM products
), drifts AS (
    SELECT run_at, subject, gaps * lag(n) OVER by_day - lag(gaps) OVER by_day * n AS moved, n * lag(n) OVER by_day AS scale
    FROM (SELECT run_at, subject, age, count(*) AS n, count(*) FILTER (is_null) AS gaps FROM cells GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY run_at, subject ORDER BY age DESC)
    QUALIFY age = 1
), repeats AS (
    SELECT run_at, subject, 1 - count(DISTINCT natural_key) / count(*) AS repeated
    FROM (SELECT run_at, 'staging_transactions' AS subject, transaction_id AS natural_key FROM lines
          UNION ALL SELECT run_at, 'master_users', user_id FROM users
          UNION ALL SELECT run_at, 'master_products', product_id FROM products
          UNION ALL SELECT run_at, 'master_orders', transaction_id FROM fact)
    GROUP BY ALL
)
SELECT run_at, 'load_freshness' AS monitor, 'all' AS subject, load_age::DOUBLE AS reading,
       CASE WHEN load_age <= 7200 THEN 'pass' WHEN load_age <= 21600 THEN 'warn' ELSE 'error' END AS status
FROM totals
UNION ALL
SELECT run_at, 'order_freshness', 'all', order_age,
       CASE WHEN order_age <= 1 THEN 'pass' WHEN order_age <= 2 THEN 'warn' ELSE 'error' END
FROM totals
UNION ALL
SELECT run_at, 'volume', 'all', 7 * today / week - 1,
       CASE WHEN ever = 0 THEN 'no_data' WHEN week IS NULL THEN 'no_baseline'
            WHEN abs(7 * today - week) * 2 > week THEN 'error'
            WHEN abs(7 * today - week) * 10 > 3 * week THEN 'warn' ELSE 'pass' END
FROM totals
UNION ALL
SELECT run_at, 'orphan_rate', 'all', days.orphan_rate, coalesce(status, 'no_data')
FROM runs LEFT JOIN orphan_rate days ON load_day = run_at::DATE - 1
UNION ALL
SELECT run_at, 'null_drift', subject, moved / scale,
       CASE WHEN drifts.subject IS NULL THEN 'no_data' WHEN scale IS NULL THEN 'no_baseline'
            WHEN 20 * abs(moved) > scale THEN 'error' WHEN 100 * abs(moved) > scale THEN 'warn' ELSE 'pass' END
FROM (SELECT run_at, unnest(['master_orders.order_date', 'master_orders.payment_method',
                             'master_orders.discount_percentage', 'master_orders.final_price_gbp',
                             'master_users.first_purchase_date', 'master_products.first_sold_date']) AS subject
      FROM runs) LEFT JOIN drifts USING (run_at, subject)
UNION ALL
SELECT run_at, 'duplicate_rate', subject, coalesce(repeated, 0), if(repeated > 0, 'error', 'pass')
FROM (SELECT run_at, unnest(['staging_transactions', 'master_users', 'master_products', 'master_orders']) AS subject
      FROM runs) LEFT JOIN repeats USING (run_at, subject)
