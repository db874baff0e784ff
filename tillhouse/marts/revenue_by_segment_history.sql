-- uses: dated_transactions, scd2_users
SELECT order_month, coalesce(past.customer_segment, 'UNKNOWN') AS segment_then,
       coalesce(present.customer_segment, 'UNKNOWN') AS segment_now,
       count(*) AS transactions, count(DISTINCT user_id) AS buyers, sum(final_price) AS revenue_usd
FROM dated_transactions
LEFT JOIN scd2_users past ON user_id = past.source_user_id AND purchase_date >= past.dbt_valid_from
                         AND purchase_date < coalesce(past.dbt_valid_to, TIMESTAMP 'infinity')
LEFT JOIN (FROM scd2_users WHERE is_current) present ON user_id = present.source_user_id
GROUP BY ALL
