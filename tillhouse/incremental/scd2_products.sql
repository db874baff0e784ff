-- uses: quarterly_lines
WITH RECURSIVE snapshots AS (
    SELECT product_id, first(category ORDER BY loaded_at DESC, category) AS category,
           (sign(sum(price)) * ((abs(sum(price) * 200)::HUGEINT + count(*)) // (2 * count(*))))::BIGINT * 0.01
               AS avg_price,
           run_time
    FROM quarterly_lines GROUP BY product_id, run_time
), versions AS (
    (FROM snapshots QUALIFY run_time = min(run_time) OVER (PARTITION BY product_id))
    UNION ALL
    SELECT next.*
    FROM versions open
    JOIN snapshots next ON next.product_id = open.product_id AND next.run_time > open.run_time
    WHERE next.category <> open.category OR abs(next.avg_price - open.avg_price) > 0.1 * abs(open.avg_price)
    QUALIFY next.run_time = min(next.run_time) OVER (PARTITION BY next.product_id)
)
SELECT md5(product_id) AS product_master_id, product_id AS source_product_id, category, avg_price,
       run_time AS dbt_valid_from, lead(run_time) OVER (PARTITION BY product_id ORDER BY run_time) AS dbt_valid_to,
       dbt_valid_to IS NULL AS is_current
FROM versions
