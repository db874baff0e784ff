-- One row per field of each well-formed record in a loadable file.
-- uses: csv_header_audit
WITH records AS (
    SELECT file_name, line_no, line_text, string_split(cleaned_header, ',') AS names
    FROM landing_lines JOIN csv_header_audit USING (file_name)
    WHERE status = 'OK'
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
), fields AS (
    SELECT file_name, line_no, unnest(names) AS column_name,
           unnest(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS field
    FROM records
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}')
)
SELECT file_name, line_no, column_name,
       nullif(translate(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field),
                        chr(13) || chr(10), '  '), '') AS content
FROM fields
