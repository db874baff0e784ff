WITH keyed AS (
    SELECT DISTINCT event_id, md5(md5(identity)) AS order_master_id, md5(identity) AS source_transaction_id,
           trim(upper(order_status), ' ') AS order_status, new_final_price, changed_at, loaded_at
    FROM (SELECT *, user_id || '-' || product_id || '-' || purchase_date || '-' || final_price_rs AS identity
          FROM order_status_events)
    WHERE identity IS NOT NULL
)
SELECT *, EXISTS (
    FROM keyed other
    WHERE other.order_master_id = event.order_master_id AND other.loaded_at < event.loaded_at
      AND (other.changed_at, other.event_id) > (event.changed_at, event.event_id)
) AS out_of_order
FROM keyed event
