-- uses: daily_rates
SELECT *, coalesce(lead(effective_date) OVER (PARTITION BY currency_from, currency_to ORDER BY effective_date) - 1,
                   DATE 'infinity') AS last_date
FROM daily_rates
