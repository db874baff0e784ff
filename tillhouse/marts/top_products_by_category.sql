-- uses: dated_transactions
SELECT order_month, category,
       (row_number() OVER (shelf ORDER BY sum(final_price) DESC, product_id))::INTEGER AS product_rank,
       product_id, sum(final_price) AS revenue_usd, count(*) AS times_sold,
       count(DISTINCT user_id) AS unique_customers, sum(sum(final_price)) OVER shelf AS category_revenue_usd
FROM dated_transactions
GROUP BY order_month, category, product_id
WINDOW shelf AS (PARTITION BY order_month, category)
QUALIFY product_rank <= 10
