-- uses: staging_transactions
SELECT transaction_id, count(*) AS row_count, count(DISTINCT loaded_at) AS load_count,
       count(DISTINCT (category, payment_method, price, discount_percentage)) AS variant_count,
       CASE WHEN variant_count > 1 THEN 'CONFLICT' WHEN load_count > 1 THEN 'RESENT' ELSE 'COPY' END AS cause,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       sum(final_price) - max(final_price) AS excess_value
FROM staging_transactions
GROUP BY transaction_id
HAVING count(*) > 1
