-- uses: dated_transactions
WITH sales AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month FROM dated_transactions
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
       sum(final_price) AS revenue_usd,
       sum(sum(final_price)) OVER (PARTITION BY cohort_month ORDER BY order_month) AS cumulative_revenue_usd
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_users
