-- Each count is named column:test, followed by :warn where a failure only warns.
-- uses: staging_transactions
WITH counts AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (category, payment_method, discount_percentage, copies)))
               AS "\0:not_null",
           count(DISTINCT transaction_id) FILTER (copies > 1) AS "transaction_id:unique",
           count(DISTINCT category) FILTER (category NOT IN (
               'BEAUTY', 'BOOKS', 'CLOTHING', 'ELECTRONICS', 'HOME_AND_KITCHEN', 'SPORTS', 'TOYS', 'OTHER'
           )) AS "category:accepted_values",
           count(DISTINCT payment_method) FILTER (payment_method NOT IN (
               'CASH_ON_DELIVERY', 'CREDIT_CARD', 'DEBIT_CARD', 'NET_BANKING', 'UPI'
           )) AS "payment_method:accepted_values:warn",
           count(*) FILTER (price <= 0) AS "price:positive",
           count(*) FILTER (final_price < 0) AS "final_price:non_negative",
           count(*) FILTER (discount_percentage NOT BETWEEN 0 AND 100) AS "discount_percentage:percent_range:warn"
    FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies FROM staging_transactions)
)
SELECT 'staging_transactions' AS model, split_part(test, ':', 1) AS column_name,
       split_part(test, ':', 2) AS test_name, if(test LIKE '%:warn', 'warn', 'error') AS severity,
       failures, if(failures = 0, 'pass', severity) AS status
FROM counts UNPIVOT (failures FOR test IN (COLUMNS(*)))
