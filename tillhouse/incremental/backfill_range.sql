-- uses: staging_transactions
FROM staging_transactions WHERE purchase_date BETWEEN DATE '2024-05-15' AND DATE '2024-06-30'
UNION ALL
SELECT * REPLACE (TIMESTAMP '2024-07-01' AS dbt_processed_at)
FROM staging_transactions
WHERE loaded_at < TIMESTAMP '2024-07-01'
  AND (purchase_date BETWEEN DATE '2024-05-15' AND DATE '2024-06-30') IS NOT TRUE
