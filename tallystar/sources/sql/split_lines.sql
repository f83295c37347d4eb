-- Every archived line with its unquoted fields, which are null if the line is malformed.
WITH marked AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY object_key) AS is_header FROM export_lines
), bare AS (
    SELECT *, ',' || if(is_header, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS text FROM marked
)
SELECT object_key, line_no, line_text, is_header,
       CASE WHEN regexp_full_match(text, '(,("([^"]|"")*"|[^,"]*))+') THEN
           list_transform(regexp_extract_all(text, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                          lambda field: replace(regexp_replace(field, '^"(.*)"$', '\1'), '""', '"')) END AS fields
FROM bare
