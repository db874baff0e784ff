-- uses: rate_periods
WITH staged AS (
    SELECT md5(user_id || '-' || product_id || '-' || purchase_date || '-' || final_price_rs) AS transaction_id,
           trim(upper(user_id), ' ') AS user_id, trim(upper(product_id), ' ') AS product_id,
           CASE WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                     AND purchase_date NOT LIKE '%0000'
                THEN try_strptime(purchase_date, '%d-%m-%Y')::DATE END AS purchase_date,
           nullif(trim(upper(currency), ' '), '') AS currency, price_rs AS price, final_price_rs AS final_price
    FROM raw_regional_data
    WHERE COLUMNS('user_id|product_id|purchase_date|price_rs') IS NOT NULL
), rated AS (
    SELECT staged.*, if(currency = 'GBP', 1, rate) AS rate
    FROM staged
    LEFT JOIN (FROM rate_periods WHERE currency_to = 'GBP')
           ON currency = currency_from AND purchase_date BETWEEN effective_date AND last_date
)
SELECT *, round(price * rate, 2) AS price_gbp, round(final_price * rate, 2) AS final_price_gbp,
       CASE WHEN currency IS NULL THEN 'NO_CURRENCY' WHEN currency = 'GBP' THEN 'OK'
            WHEN purchase_date IS NULL THEN 'NO_DATE' WHEN rate IS NULL THEN 'NO_RATE'
            ELSE 'OK' END AS conversion_status
FROM rated
