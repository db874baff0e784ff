-- The storefronts' orders as known at each monthly close, and with every load at a last one that lies at infinity.
-- uses: rate_periods
WITH closes AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS closed_at
    UNION ALL SELECT TIMESTAMP 'infinity'
), lines AS (
    SELECT storefront, md5(user_id || '-' || product_id || '-' || purchase_date || '-' || final_price_rs) AS transaction_id,
           trim(upper(user_id), ' ') AS buyer, trim(upper(product_id), ' ') AS product,
           if(category IN ('Beauty', 'Books', 'Clothing', 'Electronics', 'Home & Kitchen', 'Sports', 'Toys'),
              upper(category), 'OTHER') AS shelf,
           CASE WHEN regexp_full_match(purchase_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND purchase_date NOT LIKE '%0000'
                THEN try_strptime(purchase_date, '%d-%m-%Y')::DATE END AS order_date,
           if(payment_method IN ('Cash on Delivery', 'Credit Card', 'Debit Card', 'Net Banking'),
              upper(replace(payment_method, ' ', '_')), trim(upper(payment_method), ' ')) AS paid_by,
           price_rs, discount, final_price_rs AS final_price, nullif(trim(upper(currency), ' '), '') AS code, loaded_at
    FROM (SELECT 'MAIN' AS storefront, 'USD' AS currency, * FROM raw_ecommerce_data
          UNION ALL BY NAME SELECT 'REGIONAL' AS storefront, * FROM raw_regional_data)
    WHERE transaction_id IS NOT NULL AND price_rs IS NOT NULL
), survivors AS (
    FROM closes JOIN lines ON loaded_at < closed_at
    QUALIFY row_number() OVER (
        PARTITION BY closed_at, storefront, transaction_id
        ORDER BY code IS NULL, loaded_at DESC, price_rs DESC, discount DESC NULLS LAST, paid_by DESC NULLS LAST,
                 shelf DESC, buyer DESC, product DESC, order_date DESC NULLS LAST, final_price DESC, code DESC
    ) = 1
), winners AS (
    SELECT closed_at, storefront,
           md5(user_id || '-' || product_id || '-' || purchase_date || '-' || final_price_rs) AS transaction_id,
           event_id, trim(upper(order_status), ' ') AS status, new_final_price,
           nullif(trim(upper(currency), ' '), '') AS event_code
    FROM closes
    JOIN (SELECT 'MAIN' AS storefront, 'USD' AS currency, * FROM order_status_events
          UNION ALL BY NAME SELECT 'REGIONAL' AS storefront, * FROM regional_status_events) ON loaded_at < closed_at
    QUALIFY row_number() OVER (PARTITION BY closed_at, storefront, transaction_id ORDER BY changed_at DESC, event_id DESC) = 1
), priced AS (
    SELECT closed_at, storefront, md5(transaction_id) AS order_master_id, md5(buyer) AS user_master_id,
           md5(product) AS product_master_id, order_date, code AS currency, final_price,
           if(event_id IS NULL, 'COMPLETED', status) AS order_status,
           if(new_final_price IS NULL, code, coalesce(event_code, code)) AS net_currency,
           coalesce(new_final_price, final_price) AS net_amount
    FROM survivors LEFT JOIN winners USING (closed_at, storefront, transaction_id)
), to_gbp AS (
    FROM rate_periods WHERE currency_to = 'GBP'
)
SELECT priced.*, round(final_price * if(currency = 'GBP', 1, booked.rate), 2) AS booked_gbp,
       round(net_amount * if(net_currency = 'GBP', 1, net.rate), 2) AS net_gbp
FROM priced
LEFT JOIN to_gbp booked ON booked.currency_from = currency AND order_date BETWEEN booked.effective_date AND booked.last_date
LEFT JOIN to_gbp net ON net.currency_from = net_currency AND order_date BETWEEN net.effective_date AND net.last_date
