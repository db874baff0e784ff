-- Each staged row once for every quarterly run that sees it.
-- uses: staging_transactions
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2025-01-01', INTERVAL 3 MONTH))
                    AS run_time
      FROM staging_transactions)
WHERE loaded_at < run_time
