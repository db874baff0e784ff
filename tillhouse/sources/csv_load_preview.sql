-- uses: csv_header_audit, csv_fields
WITH data_lines AS (
    SELECT file_name, line_no, line_text
    FROM landing_lines JOIN csv_header_audit USING (file_name)
    WHERE status = 'OK'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND line_text <> ''
), amounts AS (
    SELECT file_name, line_no,
           list(column_name) FILTER (NOT regexp_full_match(content, '-?0*[0-9]{1,3}(\.[0-9]{1,2})?')) AS no_percent,
           list(column_name) FILTER (NOT regexp_full_match(content, '-?0*[0-9]{1,16}(\.[0-9]{1,2})?')) AS no_amount
    FROM csv_fields
    GROUP BY ALL
)
SELECT file_name,
       CASE WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'BAD_QUOTING'
            WHEN amounts.line_no IS NULL THEN 'WRONG_FIELD_COUNT'
            WHEN list_contains(no_amount, 'PRICE_RS') THEN 'BAD_PRICE_RS'
            WHEN list_contains(no_percent, 'DISCOUNT') THEN 'BAD_DISCOUNT'
            WHEN list_contains(no_amount, 'FINAL_PRICE_RS') THEN 'BAD_FINAL_PRICE_RS'
            ELSE 'ACCEPTED' END AS outcome,
       count(*) AS lines, min(line_no) AS first_line
FROM data_lines LEFT JOIN amounts USING (file_name, line_no)
GROUP BY ALL
