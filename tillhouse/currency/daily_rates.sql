-- One rate per pair and day, widened so that products with amounts don't overflow.
SELECT currency_from, currency_to, max(rate)::DECIMAL(19, 6) AS rate, effective_date
FROM exchange_rates
WHERE COLUMNS(*) IS NOT NULL
GROUP BY currency_from, currency_to, effective_date
