-- uses: distinct_rows, required_headers
WITH cells AS (
    FROM distinct_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (response_id, delivery_id, line_no, landed_at, submitted_at, survey_year))))
), compared AS (
    SELECT *, row_number() OVER earlier = 1 AS opens, cell IS DISTINCT FROM lag(cell) OVER earlier AS differs
    FROM cells SEMI JOIN required_headers USING (column_name)
    WINDOW earlier AS (PARTITION BY response_id, column_name ORDER BY delivery_id, line_no)
), starts AS (
    SELECT delivery_id, line_no, string_agg(column_name, ';' ORDER BY column_name) FILTER (NOT opens) AS changed_columns
    FROM compared WHERE opens OR differs GROUP BY ALL
)
SELECT response_id, (row_number() OVER versions)::INTEGER AS version_no, delivery_id, landed_at AS valid_from,
       lead(landed_at) OVER versions AS valid_to, changed_columns, comp_total
FROM starts JOIN distinct_rows USING (delivery_id, line_no)
WINDOW versions AS (PARTITION BY response_id ORDER BY delivery_id, line_no)
