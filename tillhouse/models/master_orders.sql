-- uses: staging_transactions, master_users, master_products, reporting_rate
SELECT md5(transaction_id) AS order_master_id, transaction_id AS source_transaction_id,
       user_master_id, product_master_id, purchase_date AS order_date, payment_method,
       master_products.category AS product_category,
       price AS original_price, final_price AS original_final_price, discount_percentage,
       round(price * (FROM reporting_rate), 2) AS price_gbp,
       round(final_price * (FROM reporting_rate), 2) AS final_price_gbp,
       round(price * (FROM reporting_rate), 2) - round(final_price * (FROM reporting_rate), 2)
           AS discount_amount_gbp,
       'GBP' AS reporting_currency, 'COMPLETED' AS order_status, 'RAW_ECOMMERCE_DATA' AS source_system,
       loaded_at AS source_loaded_at, dbt_processed_at, dbt_processed_at AS dbt_updated_at
FROM staging_transactions
LEFT JOIN master_users ON user_id = source_user_id
LEFT JOIN master_products ON product_id = source_product_id
