-- uses: orders_incremental_load, distinct_transactions, reporting_rate
WITH rebuilt AS (
    SELECT md5(transaction_id) AS order_master_id, transaction_id AS source_transaction_id,
           md5(user_id) AS user_master_id, md5(product_id) AS product_master_id, purchase_date AS order_date,
           payment_method, category AS product_category, price AS original_price,
           final_price AS original_final_price, discount_percentage,
           round(price * rate, 2) AS price_gbp, round(final_price * rate, 2) AS final_price_gbp,
           price_gbp - final_price_gbp AS discount_amount_gbp, 'GBP' AS reporting_currency,
           'COMPLETED' AS order_status, 'RAW_ECOMMERCE_DATA' AS source_system, loaded_at AS source_loaded_at
    FROM (SELECT *, (FROM reporting_rate) AS rate FROM distinct_transactions)
), both_builds AS (
    SELECT order_master_id AS id, COLUMNS(*)::VARCHAR FROM rebuilt
    UNION ALL
    SELECT order_master_id, COLUMNS(* EXCLUDE (dbt_processed_at, dbt_updated_at))::VARCHAR FROM orders_incremental_load
), cells AS (
    SELECT id, column_name, count(DISTINCT [value]) > 1 AS differs
    FROM both_builds UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
    GROUP BY id, column_name
)
SELECT column_name, count(id) AS compared_rows, count(*) FILTER (differs) AS differing_rows,
       min(id) FILTER (differs) AS example_key
FROM (SELECT column_name FROM (DESCRIBE FROM rebuilt)) LEFT JOIN cells USING (column_name)
GROUP BY column_name
