-- uses: staging_transactions
SELECT md5(user_id) AS user_master_id, user_id AS source_user_id,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
       count(DISTINCT transaction_id) AS total_orders, sum(final_price)::DECIMAL(18, 2) AS lifetime_value,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'LOYAL'
            WHEN total_orders >= 2 THEN 'REPEAT' ELSE 'NEW' END AS customer_segment,
       'RAW_ECOMMERCE_DATA' AS source_system, max(loaded_at) AS last_loaded_at,
       TIMESTAMP '2025-01-01' AS dbt_valid_from, NULL::TIMESTAMP AS dbt_valid_to, true AS is_current,
       false AS is_deleted, NULL::TIMESTAMP AS deleted_at, NULL::VARCHAR AS deleted_reason
FROM staging_transactions
GROUP BY user_id
