-- uses: master_orders, distinct_transactions
SELECT load_day, raw.n AS raw_rows, raw.n - coalesce(staged.n, 0) AS rejected_rows,
       coalesce(staged.n, 0) AS staged_rows, coalesce(fresh.n, 0) AS new_transactions,
       coalesce(fact.n, 0) AS fact_rows, coalesce(raw.usd, 0) AS raw_amount,
       coalesce(staged.usd, 0) AS staged_amount, coalesce(fact.usd, 0) AS fact_amount
FROM (SELECT loaded_at::DATE AS load_day, count(*) AS n, sum(final_price_rs) AS usd
      FROM raw_ecommerce_data GROUP BY 1) raw
LEFT JOIN (SELECT loaded_at::DATE AS load_day, count(*) AS n, sum(final_price) AS usd
           FROM staging_transactions GROUP BY 1) staged USING (load_day)
LEFT JOIN (SELECT first_loaded_at::DATE AS load_day, count(*) AS n
           FROM distinct_transactions GROUP BY 1) fresh USING (load_day)
LEFT JOIN (SELECT source_loaded_at::DATE AS load_day, count(*) AS n, sum(original_final_price) AS usd
           FROM master_orders GROUP BY 1) fact USING (load_day)
