-- uses: csv_header_audit, csv_fields
WITH kinds AS (
    SELECT *, CASE WHEN content IS NULL THEN 'empty'
                   WHEN regexp_full_match(content, '-?[0-9]+') THEN 'whole'
                   WHEN regexp_full_match(content, '-?[0-9]+\.[0-9]+') THEN 'fraction'
                   ELSE 'text' END AS kind
    FROM csv_fields
), headings AS (
    SELECT file_name, unnest(string_split(cleaned_header, ',')) AS column_name
    FROM csv_header_audit WHERE status = 'OK'
)
SELECT file_name, column_name,
       count(*) FILTER (kind = 'empty') AS empty_values,
       count(*) FILTER (kind = 'whole') AS whole_values,
       count(*) FILTER (kind = 'fraction') AS fraction_values,
       count(*) FILTER (kind = 'text') AS text_values,
       CASE WHEN text_values > 0 THEN 'text' WHEN fraction_values > 0 THEN 'fraction'
            WHEN whole_values > 0 THEN 'whole' ELSE 'unknown' END AS inferred_type,
       min(line_no) FILTER (kind = 'text') AS first_text_line
FROM headings LEFT JOIN kinds USING (file_name, column_name)
GROUP BY file_name, column_name
