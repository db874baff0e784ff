-- uses: dated_transactions, orders_status_upsert
SELECT order_month, category, coalesce(order_status, 'UNKNOWN') AS order_status, count(*) AS orders,
       sum(final_price) AS booked_usd, sum(coalesce(original_final_price, final_price)) AS current_usd,
       current_usd - booked_usd AS change_usd
FROM dated_transactions JOIN orders_status_upsert ON transaction_id = source_transaction_id
GROUP BY 1, 2, 3
