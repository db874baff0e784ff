-- uses: bookable_lines
SELECT transaction_id,
       trim(upper(user_id), ' ') AS user_id,
       trim(upper(product_id), ' ') AS product_id,
       coalesce((SELECT min(standard_value) FROM value_mappings
                 WHERE field_name = 'category' AND source_value = line.category), 'OTHER') AS category,
       purchase_day AS purchase_date,
       coalesce((SELECT min(standard_value) FROM value_mappings
                 WHERE field_name = 'payment_method' AND source_value = line.payment_method),
                trim(upper(payment_method), ' ')) AS payment_method,
       price_rs AS price, discount AS discount_percentage, final_price_rs AS final_price,
       loaded_at, TIMESTAMP '2025-01-01' AS dbt_processed_at
FROM bookable_lines line
