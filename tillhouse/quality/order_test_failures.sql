-- The order fact with a row number and, named column:test, whether the row fails each row-level test.
-- uses: master_orders
SELECT row_number() OVER () AS row_no, *,
       COLUMNS(* EXCLUDE (payment_method, product_category, discount_percentage)) IS NULL AS "\0:not_null",
       user_master_id NOT IN (SELECT user_master_id FROM master_users) AS "user_master_id:relationships",
       product_master_id NOT IN (SELECT product_master_id FROM master_products)
           AS "product_master_id:relationships",
       order_date > DATE '2025-01-01' AS "order_date:not_future",
       COLUMNS('^(original_.*|.*price_gbp)$') <= 0 AS "\0:positive",
       original_final_price > original_price AS "original_final_price:within_price",
       final_price_gbp > price_gbp AS "final_price_gbp:within_price",
       discount_percentage NOT BETWEEN 0 AND 100 AS "discount_percentage:percent_range",
       discount_amount_gbp < 0 AS "discount_amount_gbp:non_negative",
       reporting_currency <> 'GBP' AS "reporting_currency:accepted_values",
       order_status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED') AS "order_status:accepted_values",
       source_system <> 'RAW_ECOMMERCE_DATA' AS "source_system:accepted_values"
FROM master_orders
