-- uses: staging_transactions, rate_periods
SELECT transaction_id, purchase_date, price, final_price, rate, effective_date AS rate_date,
       round(price * rate, 2) AS price_gbp, round(final_price * rate, 2) AS final_price_gbp,
       price_gbp - final_price_gbp AS discount_amount_gbp
FROM staging_transactions
LEFT JOIN (FROM rate_periods WHERE currency_from = 'USD' AND currency_to = 'GBP')
       ON purchase_date BETWEEN effective_date AND last_date
