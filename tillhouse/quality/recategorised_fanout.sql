-- uses: master_orders
WITH staged AS (
    SELECT product_id, count(DISTINCT category) AS category_count,
           string_agg(DISTINCT category, ',' ORDER BY category) AS categories, count(*) AS staged_rows,
           sum(final_price) AS staged_value, first(category ORDER BY uses DESC, category) AS main_category
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id, category) AS uses FROM staging_transactions)
    GROUP BY product_id
), fact AS (
    SELECT product_master_id, count(*) AS fact_rows, sum(original_final_price) AS fact_value
    FROM master_orders GROUP BY product_master_id
)
SELECT product_id, category_count, categories, staged_rows, fact_rows,
       fact_value - staged_value AS overstated_value, main_category
FROM staged JOIN fact ON md5(product_id) = product_master_id
WHERE category_count > 1
