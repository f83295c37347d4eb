-- uses: newest_rows as source_rows, named_items
WITH experience AS (
    SELECT response_id,
           list_transform([years_code_pro, years_code], lambda cell: TRY_CAST(trunc(round(TRY_CAST(regexp_extract(cell,
               '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
               AS DOUBLE), 6)) AS INTEGER)) AS whole
    FROM source_rows
), findings AS (
    SELECT response_id, 'ticks_everything' AS finding
    FROM named_items WHERE option_id IS NOT NULL GROUP BY response_id
    HAVING 2 * count(DISTINCT (bridge, option_id))
           > (SELECT count(*) FROM list_questions JOIN answer_options USING (dimension))
    UNION
    SELECT response_id, 'conflicting_stances'
    FROM named_items WHERE dimension = 'DevWorkflow' GROUP BY response_id, item
    HAVING count(DISTINCT column_name = 'ai_tool_not_interested') = 2
    UNION
    SELECT response_id, 'impossible_experience' FROM experience WHERE whole[1] > whole[2]
)
SELECT findings.*, coalesce(reason, '') NOT IN ('attention_check', 'main_branch', 'employment') AS passes_gates
FROM findings JOIN cleaned_rows USING (response_id)
