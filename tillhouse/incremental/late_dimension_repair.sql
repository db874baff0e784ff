-- uses: distinct_transactions
SELECT md5(transaction_id) AS order_master_id,
       if(user_seen < TIMESTAMP '2024-12-16', md5(user_id), NULL) AS user_master_id,
       if(product_seen < TIMESTAMP '2024-12-16', md5(product_id), NULL) AS product_master_id,
       user_seen >= TIMESTAMP '2024-12-01' AS user_was_missing,
       product_seen >= TIMESTAMP '2024-12-01' AS product_was_missing,
       user_master_id IS NOT NULL AND product_master_id IS NOT NULL AS repaired
FROM distinct_transactions
JOIN (SELECT user_id, min(loaded_at) AS user_seen FROM staging_transactions GROUP BY 1) USING (user_id)
JOIN (SELECT product_id, min(loaded_at) AS product_seen FROM staging_transactions GROUP BY 1) USING (product_id)
WHERE user_was_missing OR product_was_missing
