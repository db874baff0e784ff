-- uses: dated_transactions, reporting_rate
SELECT CASE grouping(order_month, category, payment_method)
            WHEN 0 THEN 'payment' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       order_month, category, payment_method, count(*) AS transactions, count(DISTINCT user_id) AS buyers,
       sum(round(final_price * rate, 2)) AS revenue_gbp,
       sum(round(price * rate, 2) - round(final_price * rate, 2)) AS discount_gbp
FROM (SELECT *, (FROM reporting_rate) AS rate FROM dated_transactions)
GROUP BY ROLLUP (order_month, category, payment_method)
HAVING count(*) > 0
