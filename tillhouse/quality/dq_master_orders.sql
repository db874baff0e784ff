-- The columns with accepted values are constants, so each can hold one bad value at most.
-- uses: order_test_failures
WITH counts AS (
    SELECT count(if(COLUMNS('.*:.*'), 1, NULL)) AS "\0",
           count(DISTINCT order_master_id) FILTER (keys > 1) AS "order_master_id:unique",
           count(DISTINCT source_transaction_id) FILTER (ids > 1) AS "source_transaction_id:unique"
    FROM (SELECT *, count(*) OVER (PARTITION BY order_master_id) AS keys,
                 count(*) OVER (PARTITION BY source_transaction_id) AS ids FROM order_test_failures)
)
SELECT 'master_orders' AS model, split_part(test, ':', 1) AS column_name,
       split_part(test, ':', 2) AS test_name, 'error' AS severity,
       if(test_name = 'accepted_values', least(found, 1), found) AS failures,
       if(found = 0, 'pass', 'error') AS status
FROM counts UNPIVOT (found FOR test IN (COLUMNS(*)))
