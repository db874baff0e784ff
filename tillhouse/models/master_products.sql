-- DuckDB averages in floating point, so means are taken on whole hundredths.
-- uses: staging_transactions
SELECT md5(product_id) AS product_master_id, product_id AS source_product_id, category,
       count(DISTINCT transaction_id) AS times_sold, count(DISTINCT user_id) AS unique_customers,
       (sign(sum(price)) * ((abs(sum(price) * 200)::HUGEINT + count(*)) // (2 * count(*))))::BIGINT * 0.01
           AS avg_price,
       coalesce(sign(sum(discount_percentage)) * ((
           (abs(sum(discount_percentage) * 200)::HUGEINT + count(discount_percentage))
           // (2 * count(discount_percentage)) + 50) // 100), 0)::BIGINT AS avg_discount_pct,
       min(purchase_date) AS first_sold_date, max(purchase_date) AS last_sold_date,
       'RAW_ECOMMERCE_DATA' AS source_system,
       TIMESTAMP '2025-01-01' AS dbt_valid_from, NULL::TIMESTAMP AS dbt_valid_to, true AS is_current
FROM staging_transactions
GROUP BY product_id, category
