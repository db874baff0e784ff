-- uses: staging_transactions
SELECT * EXCLUDE (dbt_processed_at),
       min(loaded_at) OVER (PARTITION BY transaction_id) AS first_loaded_at,
       count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM staging_transactions
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC, price DESC, discount_percentage DESC NULLS LAST, payment_method DESC NULLS LAST,
             category DESC, user_id DESC, product_id DESC, purchase_date DESC NULLS LAST, final_price DESC
) = 1
