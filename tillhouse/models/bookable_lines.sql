-- The raw rows that reach staging, still uncleaned, with their key and parsed date.
SELECT *,
       md5(user_id || '-' || product_id || '-' || purchase_date || '-' || final_price_rs) AS transaction_id,
       CASE WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                 AND purchase_date NOT LIKE '%0000'
            THEN try_strptime(purchase_date, '%d-%m-%Y')::DATE END AS purchase_day
FROM raw_ecommerce_data
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
  AND price_rs IS NOT NULL AND final_price_rs IS NOT NULL
