-- uses: bookable_lines
WITH layouts(layout, pattern) AS (
    VALUES ('YYYY-MM-DD', '\d{4}-\d\d-\d\d'),
           ('DD/MM/YYYY', '\d\d/\d\d/\d{4}'),
           ('DD-MM-YYYY hh:mm', '\d\d-\d\d-\d{4} \d\d:\d\d')
), unread AS (
    SELECT transaction_id, purchase_date, count(*) AS row_count, min(loaded_at) AS first_loaded_at,
           try_strptime(purchase_date[:10], ['%Y-%m-%d', '%d/%m/%Y', '%d-%m-%Y'])::DATE AS recovered_date
    FROM bookable_lines
    WHERE purchase_day IS NULL
    GROUP BY transaction_id, purchase_date
)
SELECT unread.* EXCLUDE (recovered_date), layout, recovered_date,
       recovered_date <= first_loaded_at::DATE AS is_plausible
FROM unread JOIN layouts ON regexp_full_match(purchase_date, pattern)
WHERE year(recovered_date) >= 1
