-- uses: latest_rates
SELECT max(rate) AS rate FROM latest_rates WHERE currency_from = 'USD' AND currency_to = 'GBP'
