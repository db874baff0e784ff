WITH counts AS (
    SELECT 'raw_ecommerce_data' AS model, column_name, 'not_null' AS test_name, failures
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (category, discount, payment_method))) FROM raw_ecommerce_data)
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exchange_rates', column_name, 'not_null', failures
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM exchange_rates)
    UNPIVOT (failures FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'exchange_rates', 'currency_from,currency_to,effective_date', 'unique', count(*)
    FROM (SELECT 1 FROM exchange_rates WHERE COLUMNS(* EXCLUDE (rate)) IS NOT NULL
          GROUP BY currency_from, currency_to, effective_date HAVING count(*) > 1)
)
SELECT model, column_name, test_name, 'error' AS severity, failures, if(failures = 0, 'pass', 'error') AS status
FROM counts
