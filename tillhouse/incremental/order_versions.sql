-- uses: orders_history
WITH starts AS (
    FROM orders_history
    WHERE order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM
            lag(order_status) OVER (PARTITION BY order_master_id ORDER BY changed_at, event_id)
)
SELECT order_master_id, (row_number() OVER in_turn)::INTEGER AS order_version, order_status, event_id,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current,
       row_number() OVER (PARTITION BY order_master_id, order_status ORDER BY changed_at, event_id) > 1
           AS is_return
FROM starts
WINDOW in_turn AS (PARTITION BY order_master_id ORDER BY changed_at, event_id)
