-- uses: reporting_rate
SELECT 'USD' AS from_currency, 'GBP' AS to_currency, 100.00 AS amount_usd,
       round(100 * rate, 2) AS amount_gbp, rate AS rate_used
FROM reporting_rate
