-- uses: scd2_users
SELECT opened.dbt_valid_from AS run_time, closed.customer_segment AS from_segment,
       opened.customer_segment AS to_segment, count(*) AS users
FROM scd2_users opened
LEFT JOIN scd2_users closed
       ON closed.user_master_id = opened.user_master_id AND closed.dbt_valid_to = opened.dbt_valid_from
GROUP BY ALL
