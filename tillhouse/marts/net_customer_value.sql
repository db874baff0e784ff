-- uses: storefront_orders
SELECT user_master_id, count(*) AS transactions, count(*) FILTER (storefront = 'REGIONAL') AS regional_transactions,
       count(*) - count(booked_gbp + net_gbp) AS unconverted, sum(booked_gbp) AS booked_gbp, sum(net_gbp) AS net_gbp
FROM storefront_orders
ANTI JOIN (SELECT md5(trim(upper(user_id), ' ')) AS user_master_id FROM gdpr_deleted_users) USING (user_master_id)
GROUP BY user_master_id
