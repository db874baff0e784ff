-- uses: daily_rates
SELECT * FROM daily_rates
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY currency_from, currency_to)
