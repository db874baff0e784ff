-- uses: quarterly_lines
WITH snapshots AS (
    SELECT md5(user_id) AS user_master_id, user_id AS source_user_id,
           CASE WHEN count(DISTINCT transaction_id) >= 10 THEN 'VIP'
                WHEN count(DISTINCT transaction_id) >= 5 THEN 'LOYAL'
                WHEN count(DISTINCT transaction_id) >= 2 THEN 'REPEAT' ELSE 'NEW' END AS customer_segment,
           count(DISTINCT transaction_id) AS total_orders, sum(final_price) AS lifetime_value,
           run_time AS dbt_valid_from
    FROM quarterly_lines GROUP BY user_id, run_time
), versions AS (
    FROM snapshots
    QUALIFY customer_segment IS DISTINCT FROM
            lag(customer_segment) OVER (PARTITION BY source_user_id ORDER BY dbt_valid_from)
)
SELECT *, lead(dbt_valid_from) OVER (PARTITION BY source_user_id ORDER BY dbt_valid_from) AS dbt_valid_to,
       dbt_valid_to IS NULL AS is_current
FROM versions
