-- uses: staging_transactions
SELECT transaction_id, loaded_at, price, discount_percentage, final_price,
       round(price::DECIMAL(28, 2) * (100 - discount_percentage) * 0.01, 2) AS expected_final_price,
       final_price - expected_final_price AS difference
FROM staging_transactions
WHERE abs(difference) > 0.01
