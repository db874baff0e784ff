-- uses: staging_transactions, orders_status_upsert, gdpr_apply
SELECT 'staging_transactions' AS model, 'payment_method' AS column_name, payment_method AS bad_value,
       'warn' AS severity, count(*) AS row_count
FROM staging_transactions
WHERE payment_method NOT IN ('CASH_ON_DELIVERY', 'CREDIT_CARD', 'DEBIT_CARD', 'NET_BANKING', 'UPI')
GROUP BY payment_method
UNION ALL
SELECT 'orders_status_upsert', 'order_status', order_status, 'error', count(*)
FROM orders_status_upsert
WHERE order_status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')
GROUP BY order_status
UNION ALL
SELECT 'gdpr_apply', 'deleted_reason', deleted_reason, 'warn', count(*)
FROM gdpr_apply
WHERE is_deleted AND deleted_reason NOT IN (
    'USER_REQUEST', 'ACCOUNT_CLOSURE', 'REGULATORY_REQUIREMENT', 'DATA_RETENTION_POLICY', 'LEGAL_OBLIGATION')
GROUP BY deleted_reason
