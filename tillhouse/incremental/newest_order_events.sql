-- uses: orders_history
SELECT order_master_id, event_id, order_status, new_final_price, changed_at,
       count(*) OVER same_order AS event_count, min(changed_at) OVER same_order AS first_changed_at
FROM orders_history
WINDOW same_order AS (PARTITION BY order_master_id)
QUALIFY row_number() OVER (same_order ORDER BY changed_at DESC, event_id DESC) = 1
