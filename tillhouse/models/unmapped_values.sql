-- uses: bookable_lines
WITH seen AS (
    SELECT 'category' AS field_name, category AS source_value, final_price_rs, loaded_at FROM bookable_lines
    UNION ALL
    SELECT 'payment_method', payment_method, final_price_rs, loaded_at FROM bookable_lines
)
SELECT field_name, source_value, count(*) AS row_count, sum(final_price_rs) AS amount,
       min(loaded_at) AS first_loaded_at,
       (SELECT min(standard_value) FROM value_mappings entry
        WHERE entry.field_name = seen.field_name
          AND trim(upper(entry.source_value), ' ') = trim(upper(seen.source_value), ' ')) AS suggested_value
FROM seen ANTI JOIN (FROM value_mappings WHERE standard_value IS NOT NULL) USING (field_name, source_value)
WHERE source_value IS NOT NULL
GROUP BY field_name, source_value
