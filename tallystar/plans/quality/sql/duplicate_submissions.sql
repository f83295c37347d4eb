-- uses: newest_rows, required_headers
WITH forms AS (
    SELECT response_id, list((column_name, cell) ORDER BY column_name) AS answers
    FROM (FROM newest_rows UNPIVOT (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (response_id, delivery_id, line_no, landed_at, submitted_at, survey_year)))))
    SEMI JOIN required_headers USING (column_name)
    WHERE cell NOT IN ('', 'NA') GROUP BY response_id HAVING count(*) >= 20
)
SELECT response_id, min(response_id) OVER alike AS first_response_id, count(*) OVER alike AS group_size
FROM forms WINDOW alike AS (PARTITION BY answers) QUALIFY group_size > 1
