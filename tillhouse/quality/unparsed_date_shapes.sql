-- uses: bookable_lines
SELECT regexp_replace(regexp_replace(purchase_date, '[A-Za-z]', 'A', 'g'), '[0-9]', '9', 'g') AS shape,
       count(*) AS row_count, count(DISTINCT purchase_date) AS distinct_values, min(purchase_date) AS example,
       count(try_strptime(purchase_date, '%Y-%m-%d')) FILTER (
           regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND purchase_date NOT LIKE '0000%'
       ) AS iso_rows,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM bookable_lines
WHERE purchase_day IS NULL
GROUP BY shape
