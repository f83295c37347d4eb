-- uses: newest_rows, list_questions
-- Per response, topic and option named in either cell: whether it is worked with and whether it is wanted.
WITH pieces AS (
    SELECT response_id, split_part(side, '_', 1) AS topic, side, trim(unnest(string_split(cell, ';')), ' ') AS option_name
    FROM newest_rows UNPIVOT (cell FOR side IN (COLUMNS('^(language|database|platform)_(worked|wanted)$')))
)
SELECT response_id, topic, option_id, option_name,
       bool_or(ends_with(side, 'worked')) AS worked, bool_or(ends_with(side, 'wanted')) AS wanted
FROM pieces JOIN list_questions ON column_name = topic || '_worked' JOIN answer_options USING (dimension, option_name)
WHERE option_name NOT IN ('', 'NA') GROUP BY ALL
