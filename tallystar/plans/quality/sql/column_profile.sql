WITH cells AS (
    SELECT *, nullif(nullif(cell, ''), 'NA') AS value
    FROM survey_responses UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (response_id, delivery_id, line_no, landed_at, submitted_at, survey_year))))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY survey_year, column_name, value) AS times FROM cells
)
SELECT survey_year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells, count(*) FILTER (cell = 'NA') AS na_cells,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY times DESC, value) AS top_value, max(times) AS top_count
FROM counted GROUP BY ALL
