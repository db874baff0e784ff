-- uses: bookable_lines
SELECT transaction_id,
       trim(upper(user_id), ' ') AS user_id,
       trim(upper(product_id), ' ') AS product_id,
       if(category IN ('Beauty', 'Books', 'Clothing', 'Electronics', 'Home & Kitchen', 'Sports', 'Toys'),
          upper(replace(category, ' & ', '_and_')), 'OTHER') AS category,
       purchase_day AS purchase_date,
       if(payment_method IN ('Cash on Delivery', 'Credit Card', 'Debit Card', 'Net Banking'),
          upper(replace(payment_method, ' ', '_')), trim(upper(payment_method), ' ')) AS payment_method,
       price_rs AS price, discount AS discount_percentage, final_price_rs AS final_price,
       loaded_at, TIMESTAMP '2025-01-01' AS dbt_processed_at
FROM bookable_lines
