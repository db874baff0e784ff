SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           user_id, product_id, purchase_date, category,
           price_rs::VARCHAR, discount::VARCHAR, final_price_rs::VARCHAR, payment_method
       ]], '-')) AS row_key,
       count(*) AS row_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_ecommerce_data
GROUP BY row_key
