-- uses: staging_transactions
WITH lines AS (
    SELECT *, count(DISTINCT category) OVER (PARTITION BY product_id) AS listings
    FROM staging_transactions WHERE loaded_at < TIMESTAMP '2025-01-01'
), users AS (
    SELECT user_id, count(DISTINCT transaction_id) AS total_orders, sum(final_price) AS lifetime_value,
           min(loaded_at) AS first_loaded_at, sum(listings) AS fact_rows
    FROM lines GROUP BY user_id
), requested AS (
    SELECT trim(upper(user_id), ' ') AS user_id, min(requested_at) AS requested_at,
           first(deleted_reason ORDER BY requested_at, request_id) AS deleted_reason
    FROM gdpr_deleted_users WHERE requested_at < TIMESTAMP '2025-01-01' GROUP BY 1
)
SELECT md5(user_id) AS user_master_id, if(requested_at IS NULL, user_id, NULL) AS source_user_id, total_orders,
       lifetime_value,
       CASE WHEN total_orders >= 10 THEN 'VIP' WHEN total_orders >= 5 THEN 'LOYAL'
            WHEN total_orders >= 2 THEN 'REPEAT' ELSE 'NEW' END AS customer_segment,
       requested_at IS NOT NULL AS is_deleted,
       CASE WHEN NOT is_deleted THEN NULL
            WHEN greatest(requested_at, first_loaded_at) < TIMESTAMP '2024-07-01' THEN TIMESTAMP '2024-07-01'
            WHEN greatest(requested_at, first_loaded_at) < TIMESTAMP '2024-12-01' THEN TIMESTAMP '2024-12-01'
            ELSE TIMESTAMP '2025-01-01' END AS deleted_at,
       deleted_reason, requested_at, deleted_at::DATE - requested_at::DATE AS days_to_delete,
       if(is_deleted, 0, fact_rows) AS published_orders
FROM users LEFT JOIN requested USING (user_id)
