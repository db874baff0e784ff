-- uses: staging_transactions, reporting_rate
WITH early AS (
    FROM staging_transactions WHERE loaded_at < TIMESTAMP '2024-12-01'
), products AS (
    SELECT product_id, min(purchase_date) AS first_sold_date, (100 * sum(price))::HUGEINT AS cents, count(*) AS n
    FROM early GROUP BY product_id, category
), contents(model, kind, dated, amount) AS (
    SELECT 'staging_transactions', 'VIEW', purchase_date, final_price FROM staging_transactions
    UNION ALL
    SELECT 'master_users', 'TABLE', min(purchase_date), sum(final_price) FROM early GROUP BY user_id
    UNION ALL
    SELECT 'master_products', 'TABLE', first_sold_date, (sign(cents) * ((2 * abs(cents) + n) // (2 * n)))::BIGINT * 0.01
    FROM products
    UNION ALL
    SELECT 'master_orders', 'TABLE', purchase_date, round(final_price * (FROM reporting_rate), 2)
    FROM early JOIN products USING (product_id)
)
SELECT model, kind, coalesce(left(dated::VARCHAR, 7), 'unknown') AS month, count(*) AS row_count,
       sum(amount) AS amount_total
FROM contents
GROUP BY ALL
