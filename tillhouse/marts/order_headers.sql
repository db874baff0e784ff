-- uses: dated_transactions, reporting_rate
SELECT md5(user_id) AS user_master_id, purchase_date AS order_date, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, sum(final_price) AS final_price_usd,
       sum(round(price * rate, 2)) AS price_gbp, sum(round(final_price * rate, 2)) AS final_price_gbp,
       price_gbp - final_price_gbp AS discount_amount_gbp,
       if(count(DISTINCT payment_method) > 1, 'MIXED', any_value(payment_method)) AS payment_method
FROM (SELECT *, (FROM reporting_rate) AS rate FROM dated_transactions)
GROUP BY user_id, purchase_date
