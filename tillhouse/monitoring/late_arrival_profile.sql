-- uses: dated_transactions
SELECT order_month, count(*) AS transactions, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay IN (0, 1)) AS on_time, count(*) FILTER (delay BETWEEN 2 AND 7) AS within_week,
       count(*) FILTER (delay BETWEEN 8 AND 30) AS within_month, count(*) FILTER (delay > 30) AS later,
       (list(delay ORDER BY delay) FILTER (delay >= 0))[(99 * (transactions - early) + 99) // 100]
           AS p99_delay_days,
       max(delay) FILTER (delay >= 0) AS max_delay_days
FROM (SELECT *, (first_loaded_at::DATE - purchase_date)::INTEGER AS delay FROM dated_transactions)
GROUP BY order_month
