-- uses: order_versions
WITH moves AS (
    SELECT old.order_master_id, old.order_status AS from_status, new.order_status AS to_status,
           date_sub('second', old.valid_from, new.valid_from) AS seconds
    FROM order_versions old
    JOIN order_versions new
      ON new.order_master_id = old.order_master_id AND new.order_version = old.order_version + 1
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_master_id) AS orders,
       list(seconds ORDER BY seconds)[(transitions + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM moves
GROUP BY from_status, to_status
