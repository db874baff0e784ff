-- uses: staging_transactions, reporting_rate
WITH batches AS (
    SELECT *, CASE WHEN loaded_at < TIMESTAMP '2024-07-01' THEN TIMESTAMP '2024-07-01'
                   WHEN loaded_at < TIMESTAMP '2024-12-01' THEN TIMESTAMP '2024-12-01'
                   ELSE TIMESTAMP '2025-01-01' END AS run_time
    FROM staging_transactions
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, run_time
        ORDER BY loaded_at DESC, price DESC, discount_percentage DESC NULLS LAST, payment_method DESC NULLS LAST,
                 category DESC, user_id DESC, product_id DESC, purchase_date DESC NULLS LAST, final_price DESC
    ) = 1
)
SELECT md5(transaction_id) AS order_master_id, transaction_id AS source_transaction_id,
       md5(user_id) AS user_master_id, md5(product_id) AS product_master_id, purchase_date AS order_date,
       payment_method, category AS product_category, price AS original_price,
       arg_max(final_price, run_time) OVER same_order AS original_final_price, discount_percentage,
       round(price * rate, 2) AS price_gbp, round(final_price * rate, 2) AS final_price_gbp,
       price_gbp - final_price_gbp AS discount_amount_gbp,
       'GBP' AS reporting_currency, 'COMPLETED' AS order_status, 'RAW_ECOMMERCE_DATA' AS source_system,
       loaded_at AS source_loaded_at, run_time AS dbt_processed_at, max(run_time) OVER same_order AS dbt_updated_at
FROM (SELECT *, (FROM reporting_rate) AS rate FROM batches)
WINDOW same_order AS (PARTITION BY transaction_id)
QUALIFY run_time = min(run_time) OVER same_order
