-- uses: cleaned_rows, list_questions
-- One row per item of every list cell, with its row's other columns and its option if it has one.
WITH cells AS (
    UNPIVOT cleaned_rows ON COLUMNS('^(learn_code|.*_worked|op_sys_professional|ai_tool_.*)$')
    INTO NAME column_name VALUE cell
), pieces AS (
    SELECT * EXCLUDE (cell), trim(unnest(string_split(cell, ';')), ' ') AS item FROM cells
)
SELECT pieces.*, q.bridge, q.dimension, o.option_id
FROM pieces
JOIN list_questions q USING (column_name)
LEFT JOIN answer_options o ON o.dimension = q.dimension AND o.option_name = item
WHERE item NOT IN ('', 'NA')
