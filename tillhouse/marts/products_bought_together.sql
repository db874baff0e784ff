-- uses: distinct_transactions
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT user_id, purchase_date, product_id FROM distinct_transactions
          WHERE purchase_date IS NOT NULL AND user_id NOT IN ('GUEST-CHECKOUT', ''))
), pairs AS (
    SELECT own.product_id, other.product_id AS other_product_id, count(*) AS pair_baskets,
           own.baskets AS product_baskets, other.baskets AS other_baskets
    FROM items own JOIN items other USING (user_id, purchase_date)
    WHERE own.product_id <> other.product_id
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY pair_baskets DESC, other_baskets, other_product_id)
           AS partner_rank,
       other_product_id, pair_baskets, product_baskets, other_baskets, pair_baskets / product_baskets AS confidence,
       confidence * (SELECT count(DISTINCT (user_id, purchase_date)) FROM items) / other_baskets AS lift
FROM pairs
QUALIFY partner_rank <= 10
