-- uses: master_users
SELECT user_master_id, total_orders, customer_segment, md5(visible_id) AS merged_user_master_id,
       count(*) OVER alike AS merged_users, (sum(total_orders) OVER alike)::BIGINT AS merged_orders,
       sum(lifetime_value) OVER alike AS merged_value,
       CASE WHEN merged_orders < 2 THEN 'NEW' WHEN merged_orders < 5 THEN 'REPEAT'
            WHEN merged_orders < 10 THEN 'LOYAL' ELSE 'VIP' END AS merged_segment
FROM (SELECT *, regexp_replace(source_user_id, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g') AS visible_id FROM master_users)
WHERE visible_id <> ''
WINDOW alike AS (PARTITION BY visible_id)
QUALIFY merged_users > 1
