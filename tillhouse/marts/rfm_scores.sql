-- uses: master_users
SELECT user_master_id, customer_segment,
       greatest(DATE '2025-01-01' - last_purchase_date, 0)::INTEGER AS recency_days, total_orders, lifetime_value,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM master_users
WHERE last_purchase_date IS NOT NULL
