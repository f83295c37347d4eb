-- uses: newest_rows
WITH RECURSIVE forms AS (
    SELECT response_id, list_transform([*COLUMNS('^(learn_code|.*_worked|op_sys_professional|ai_tool_.*)$')],
                                       lambda cell: coalesce(nullif(cell, ''), 'NA')) AS cells
    FROM newest_rows
), remainders AS (
    SELECT response_id, left_out, list_filter(cells, lambda cell, place: place <> left_out) AS rest
    FROM forms, generate_series(1, 14) AS places (left_out)
    WHERE len(list_filter(cells, lambda cell: cell <> 'NA')) >= 10
), neighbours AS (
    SELECT DISTINCT a.response_id AS one, b.response_id AS other
    FROM remainders a JOIN remainders b USING (left_out, rest) WHERE a.response_id <> b.response_id
), connected AS (
    FROM neighbours
    UNION
    SELECT connected.one, neighbours.other FROM connected JOIN neighbours ON neighbours.one = connected.other
)
SELECT one AS response_id, min(other) AS ring_id, count(*) AS ring_size FROM connected GROUP BY one
