-- uses: cleaned_rows
-- The same rows with whole years and item counts.
WITH derived AS (
    SELECT *,
           list_transform([years_code, work_exp], lambda cell: TRY_CAST(trunc(round(TRY_CAST(regexp_extract(cell,
               '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
               AS DOUBLE), 6)) AS INTEGER)) AS whole,
           list_transform(
               [language_worked, database_worked, platform_worked, webframe_worked, embedded_worked, misc_tech_worked,
                tools_tech_worked, collab_tools_worked, op_sys_professional, ai_search_worked],
               lambda cell: len(list_filter(string_split(coalesce(cell, ''), ';'),
                                            lambda piece: trim(piece, ' ') NOT IN ('', 'NA')))::INTEGER) AS n
    FROM cleaned_rows
)
SELECT * EXCLUDE (whole, n) REPLACE (whole[1] AS years_code, whole[2] AS work_exp),
       n[1] AS language_count, n[2] AS database_count, n[3] AS cloud_count, n[4] AS webframe_count,
       n[5] AS embedded_count, n[6] AS misc_tech_count, n[7] AS dev_tool_count, n[8] AS collab_tools_count,
       n[9] AS op_sys_count, n[10] AS ai_search_dev_count
FROM derived
