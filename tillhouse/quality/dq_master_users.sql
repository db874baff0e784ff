-- Each count is named column:test, followed by :warn where a failure only warns.
-- uses: master_users
WITH counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (dbt_valid_to, deleted_at, deleted_reason, keys, ids)))
               AS "\0:not_null",
           count(DISTINCT user_master_id) FILTER (keys > 1) AS "user_master_id:unique",
           count(DISTINCT source_user_id) FILTER (ids > 1) AS "source_user_id:unique",
           count(*) FILTER (first_purchase_date > DATE '2025-01-01') AS "first_purchase_date:not_future",
           count(*) FILTER (last_purchase_date > DATE '2025-01-01') AS "last_purchase_date:not_future",
           count(*) FILTER (last_purchase_date < first_purchase_date) AS "last_purchase_date:date_order",
           count(*) FILTER (total_orders <= 0) AS "total_orders:positive",
           count(*) FILTER (lifetime_value < 0) AS "lifetime_value:non_negative",
           count(DISTINCT customer_segment) FILTER (customer_segment NOT IN ('VIP', 'LOYAL', 'REPEAT', 'NEW'))
               AS "customer_segment:accepted_values",
           count(DISTINCT nullif(source_system, 'RAW_ECOMMERCE_DATA')) AS "source_system:accepted_values",
           count(DISTINCT is_current) FILTER (is_current NOT IN (true, false)) AS "is_current:accepted_values",
           count(DISTINCT is_deleted) FILTER (is_deleted NOT IN (true, false)) AS "is_deleted:accepted_values",
           count(DISTINCT deleted_reason) FILTER (is_deleted AND deleted_reason NOT IN (
               'USER_REQUEST', 'ACCOUNT_CLOSURE', 'REGULATORY_REQUIREMENT', 'DATA_RETENTION_POLICY',
               'LEGAL_OBLIGATION'
           )) AS "deleted_reason:accepted_values:warn"
    FROM (SELECT *, count(*) OVER (PARTITION BY user_master_id) AS keys,
                 count(*) OVER (PARTITION BY source_user_id) AS ids FROM master_users)
)
SELECT 'master_users' AS model, split_part(test, ':', 1) AS column_name,
       split_part(test, ':', 2) AS test_name, if(test LIKE '%:warn', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counts UNPIVOT (failures FOR test IN (COLUMNS(*)))
