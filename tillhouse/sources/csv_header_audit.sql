WITH files AS (
    SELECT file_name,
           [upper(trim(regexp_replace(regexp_replace(name, '[^A-Za-z0-9_]', '_', 'g'), '_+', '_', 'g'), '_'))
            FOR name IN string_split(line_text, ',')] AS names,
           (SELECT count(*) FROM landing_lines other
            WHERE other.file_name = header.file_name AND other.line_no > header.line_no
              AND other.line_text <> '') AS data_lines
    FROM landing_lines header
    WHERE line_no = (SELECT min(line_no) FROM landing_lines other WHERE other.file_name = header.file_name)
)
SELECT file_name, array_to_string(names, ',') AS cleaned_header, data_lines,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'NOT_CSV'
            WHEN len(list_distinct(names)) < len(names) THEN 'COLLISION'
            WHEN len(names) <> 8 OR NOT list_has_all(names, [
                'USER_ID', 'PRODUCT_ID', 'PURCHASE_DATE', 'CATEGORY',
                'PRICE_RS', 'DISCOUNT', 'FINAL_PRICE_RS', 'PAYMENT_METHOD'
            ]) THEN 'WRONG_COLUMNS'
            WHEN data_lines = 0 THEN 'EMPTY'
            ELSE 'OK' END AS status
FROM files
