-- uses: dated_transactions, rate_periods
WITH quoted AS (FROM rate_periods WHERE currency_from = 'USD'),
sales AS (
    SELECT *, unnest((SELECT list(DISTINCT currency_to) FROM quoted)) AS reporting_currency
    FROM dated_transactions
)
SELECT order_month, reporting_currency, count(*) AS transactions, count(*) - count(rate) AS unconverted,
       sum(round(final_price * rate, 2)) AS revenue
FROM sales
LEFT JOIN quoted ON reporting_currency = currency_to AND purchase_date BETWEEN effective_date AND last_date
GROUP BY order_month, reporting_currency
