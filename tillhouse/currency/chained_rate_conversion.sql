-- uses: regional_orders_gbp, latest_rates
WITH RECURSIVE paths AS (
    SELECT ['GBP'] AS codes, 1::DOUBLE AS rate_to_gbp
    UNION ALL
    SELECT list_prepend(currency_from, codes), rate::DOUBLE * rate_to_gbp
    FROM paths JOIN latest_rates ON currency_to = codes[1]
    WHERE NOT list_contains(codes, currency_from)
), best AS (
    FROM paths QUALIFY row_number() OVER (PARTITION BY codes[1] ORDER BY len(codes), codes) = 1
), revenue AS (
    SELECT currency, count(*) AS row_count, sum(final_price) AS amount_local
    FROM regional_orders_gbp WHERE currency IS NOT NULL GROUP BY currency
)
SELECT revenue.*, array_to_string(codes, '>') AS chain, (len(codes) - 1)::INTEGER AS hops, rate_to_gbp,
       amount_local * rate_to_gbp AS amount_gbp
FROM revenue LEFT JOIN best ON currency = codes[1]
