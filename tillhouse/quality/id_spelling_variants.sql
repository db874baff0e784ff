-- uses: bookable_lines
WITH lines AS (
    SELECT *, count(DISTINCT transaction_id) OVER (PARTITION BY purchase) AS keys
    FROM (SELECT *, [trim(upper(user_id), ' '), trim(upper(product_id), ' '), purchase_date,
                     final_price_rs::VARCHAR] AS purchase FROM bookable_lines)
), ids AS (
    SELECT 'user' AS entity, user_id AS spelling, purchase, keys FROM lines
    UNION ALL
    SELECT 'product', product_id, purchase, keys FROM lines
)
SELECT entity, trim(upper(spelling), ' ') AS clean_id, count(DISTINCT spelling) AS spellings,
       count(*) AS row_count, first(spelling ORDER BY uses DESC, spelling) AS usual_spelling,
       count(DISTINCT purchase) FILTER (keys > 1) AS split_purchases
FROM (SELECT *, count(*) OVER (PARTITION BY entity, spelling) AS uses FROM ids)
GROUP BY entity, clean_id
HAVING spellings > 1
