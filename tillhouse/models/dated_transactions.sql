-- uses: distinct_transactions
SELECT *, date_trunc('month', purchase_date)::DATE AS order_month
FROM distinct_transactions
WHERE purchase_date IS NOT NULL
