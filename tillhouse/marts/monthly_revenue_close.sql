-- uses: storefront_states
WITH accounts AS (
    SELECT closed_at, storefront, coalesce(left(order_date::VARCHAR, 7), 'unknown') AS order_month, count(*) AS orders,
           count(*) - count(net_gbp) AS unconverted_orders, count(*) FILTER (seen = 1) AS new_orders,
           count(*) FILTER (seen > 1 AND net_gbp IS DISTINCT FROM previous) AS restated_orders,
           coalesce(sum(net_gbp), 0) AS balance_gbp
    FROM (SELECT *, row_number() OVER history AS seen, lag(net_gbp) OVER history AS previous FROM storefront_states
          WINDOW history AS (PARTITION BY storefront, order_master_id ORDER BY closed_at))
    WHERE isfinite(closed_at)
    GROUP BY ALL
)
SELECT now.*, now.balance_gbp - coalesce(was.balance_gbp, 0) AS posted_gbp
FROM accounts now
LEFT JOIN accounts was ON was.closed_at + INTERVAL 1 MONTH = now.closed_at
                      AND was.storefront = now.storefront AND was.order_month = now.order_month
