-- uses: staging_transactions, regional_orders_gbp, rate_periods
WITH aged AS (
    SELECT currency, purchase_date, final_price, purchase_date - effective_date AS age
    FROM (SELECT 'USD' AS currency, purchase_date, final_price FROM staging_transactions
          UNION ALL
          SELECT currency, purchase_date, final_price FROM regional_orders_gbp)
    LEFT JOIN (FROM rate_periods WHERE currency_to = 'GBP')
           ON currency = currency_from AND purchase_date BETWEEN effective_date AND last_date
    WHERE currency <> 'GBP' AND purchase_date IS NOT NULL
)
SELECT currency, date_trunc('month', purchase_date)::DATE AS order_month, count(*) AS lines,
       count(*) - count(age) AS lines_without_rate, count(*) FILTER (age > 31) AS stale_lines,
       sum(if(age > 31, final_price, 0)) AS stale_amount_local, max(age) AS oldest_rate_days
FROM aged
GROUP BY ALL
