-- uses: dated_transactions, rate_periods, reporting_rate
WITH months AS (
    SELECT order_month, category, count(*) AS transactions, sum(final_price) AS revenue_usd,
           sum(round(final_price * (FROM reporting_rate), 2)) AS revenue_latest_gbp,
           sum(round(final_price * rate, 2)) AS revenue_asof_gbp
    FROM dated_transactions JOIN rate_periods ON purchase_date BETWEEN effective_date AND last_date
    WHERE currency_from = 'USD' AND currency_to = 'GBP'
    GROUP BY order_month, category
)
SELECT *, revenue_asof_gbp - revenue_latest_gbp AS restatement_gbp FROM months
