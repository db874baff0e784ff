-- uses: master_orders
WITH seen AS (FROM staging_transactions WHERE loaded_at < TIMESTAMP '2024-12-01')
SELECT 'user_master_id' AS column_name, user_master_id AS missing_key, count(*) AS order_rows,
       min(source_loaded_at) AS first_loaded_at
FROM master_orders WHERE user_master_id NOT IN (SELECT md5(user_id) FROM seen)
GROUP BY user_master_id
UNION ALL
SELECT 'product_master_id', product_master_id, count(*), min(source_loaded_at)
FROM master_orders WHERE product_master_id NOT IN (SELECT md5(product_id) FROM seen)
GROUP BY product_master_id
