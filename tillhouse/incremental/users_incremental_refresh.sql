-- uses: master_users
WITH stored AS (
    SELECT user_id, count(DISTINCT transaction_id) AS orders
    FROM staging_transactions WHERE loaded_at < TIMESTAMP '2024-12-01' GROUP BY user_id
)
SELECT user_master_id, source_user_id, first_purchase_date, last_purchase_date, total_orders, lifetime_value,
       customer_segment, last_loaded_at,
       CASE WHEN orders IS NULL THEN 'INSERTED' WHEN last_loaded_at >= TIMESTAMP '2024-12-01' THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS change_type,
       CASE WHEN orders >= 10 THEN 'VIP' WHEN orders >= 5 THEN 'LOYAL' WHEN orders >= 2 THEN 'REPEAT'
            WHEN orders = 1 THEN 'NEW' END AS previous_segment,
       total_orders - coalesce(orders, 0) AS orders_added
FROM master_users LEFT JOIN stored ON source_user_id = user_id
