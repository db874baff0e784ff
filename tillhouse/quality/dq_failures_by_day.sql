-- uses: staging_transactions
WITH counts AS (
    SELECT loaded_at::DATE AS load_day, count(*) AS tested_rows,
           count(*) FILTER (purchase_date IS NULL) AS "purchase_date:not_null:error",
           count(*) FILTER (payment_method NOT IN (
               'CASH_ON_DELIVERY', 'CREDIT_CARD', 'DEBIT_CARD', 'NET_BANKING', 'UPI'
           )) AS "payment_method:accepted_values:warn",
           count(*) FILTER (price <= 0) AS "price:positive:error",
           count(*) FILTER (final_price < 0) AS "final_price:non_negative:error",
           count(*) FILTER (discount_percentage NOT BETWEEN 0 AND 100) AS "discount_percentage:percent_range:warn"
    FROM staging_transactions
    GROUP BY load_day
)
SELECT load_day, split_part(test, ':', 1) AS column_name, split_part(test, ':', 2) AS test_name,
       split_part(test, ':', 3) AS severity, failing_rows, tested_rows, failing_rows / tested_rows AS failure_rate
FROM counts UNPIVOT (failing_rows FOR test IN (COLUMNS(':')))
WHERE failing_rows > 0
