-- uses: master_orders
WITH counts(model, key_column, row_count, distinct_keys) AS (
    SELECT 'staging_transactions', 'transaction_id', count(*), count(DISTINCT transaction_id)
    FROM staging_transactions
    UNION ALL
    SELECT 'master_users', 'source_user_id', count(*), count(DISTINCT source_user_id) FROM master_users
    UNION ALL
    SELECT 'master_products', 'source_product_id', count(*), count(DISTINCT source_product_id) FROM master_products
    UNION ALL
    SELECT 'master_orders', 'source_transaction_id', count(*), count(DISTINCT source_transaction_id)
    FROM master_orders
)
SELECT *, (row_count - distinct_keys) / greatest(row_count, 1) AS duplicate_rate,
       if(row_count > distinct_keys, 'error', 'pass') AS status
FROM counts
