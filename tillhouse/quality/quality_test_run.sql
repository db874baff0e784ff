-- uses: dq_sources, dq_staging, dq_master_users, dq_master_products, dq_master_orders
FROM dq_sources
UNION ALL FROM dq_staging
UNION ALL FROM dq_master_users
UNION ALL FROM dq_master_products
UNION ALL FROM dq_master_orders
