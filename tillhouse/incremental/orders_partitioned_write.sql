-- uses: master_orders
SELECT coalesce(strftime(order_date, '%Y-%m'), 'unknown') AS order_month, count(*) AS row_count,
       count(DISTINCT order_master_id) AS orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, sum(final_price_gbp) AS final_price_gbp
FROM master_orders
GROUP BY order_month
