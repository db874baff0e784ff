-- Each step of the recursion judges the remaining rows of the products that lost one in the step before.
-- uses: distinct_transactions
WITH RECURSIVE judged AS (
    SELECT transaction_id, product_id, price, 0 AS step, false AS removed, true AS goes_on
    FROM distinct_transactions
    UNION ALL
    SELECT transaction_id, product_id, price, step + 1, too_far, bool_or(too_far) OVER (PARTITION BY product_id)
    FROM (
        SELECT *, (n * x - s) * (n * x - s) * (n - 1) > 9 * n * (n * q - s * s) AS too_far
        FROM (SELECT *, count(*) OVER product AS n, sum(x) OVER product AS s, sum(x * x) OVER product AS q
              FROM (SELECT *, (price::DECIMAL(28, 2) * 100)::HUGEINT AS x FROM judged WHERE goes_on AND NOT removed)
              WINDOW product AS (PARTITION BY product_id))
    )
), kept AS (
    SELECT product_id, count(*) AS kept_rows, avg(price) AS kept_mean_price
    FROM judged WHERE NOT goes_on GROUP BY product_id
)
SELECT transaction_id, product_id, price, step AS removed_in_round, kept_rows, kept_mean_price
FROM judged JOIN kept USING (product_id)
WHERE removed
