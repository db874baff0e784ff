SELECT *, concat_ws(',', if(user_id IS NULL, 'user_id', NULL), if(product_id IS NULL, 'product_id', NULL),
                    if(purchase_date IS NULL, 'purchase_date', NULL), if(price_rs IS NULL, 'price_rs', NULL),
                    if(final_price_rs IS NULL, 'final_price_rs', NULL)) AS missing_columns
FROM raw_ecommerce_data
WHERE missing_columns <> ''
