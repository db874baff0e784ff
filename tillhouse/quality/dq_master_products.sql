-- Each count is named column:test, followed by :warn where a failure only warns.
-- uses: master_products
WITH counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (avg_discount_pct, dbt_valid_to, keys, ids))) AS "\0:not_null",
           count(DISTINCT product_master_id) FILTER (keys > 1) AS "product_master_id:unique",
           count(DISTINCT source_product_id) FILTER (ids > 1) AS "source_product_id:unique",
           count(*) FILTER (times_sold < 0) AS "times_sold:non_negative",
           count(*) FILTER (unique_customers NOT BETWEEN 0 AND times_sold) AS "unique_customers:within_times_sold",
           count(*) FILTER (avg_price <= 0) AS "avg_price:positive",
           count(*) FILTER (avg_discount_pct NOT BETWEEN 0 AND 100) AS "avg_discount_pct:percent_range:warn",
           count(*) FILTER (last_sold_date < first_sold_date) AS "last_sold_date:date_order",
           count(DISTINCT nullif(source_system, 'RAW_ECOMMERCE_DATA')) AS "source_system:accepted_values",
           count(DISTINCT is_current) FILTER (is_current NOT IN (true, false)) AS "is_current:accepted_values"
    FROM (SELECT *, count(*) OVER (PARTITION BY product_master_id) AS keys,
                 count(*) OVER (PARTITION BY source_product_id) AS ids FROM master_products)
)
SELECT 'master_products' AS model, split_part(test, ':', 1) AS column_name,
       split_part(test, ':', 2) AS test_name, if(test LIKE '%:warn', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counts UNPIVOT (failures FOR test IN (COLUMNS(*)))
