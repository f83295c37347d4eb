-- uses: current_rows, choices
WITH lists AS (
    SELECT response_id, column_name, nullif(string_agg(option_name, ';' ORDER BY option_id), '') AS names
    FROM choices JOIN list_questions USING (bridge) GROUP BY ALL
), wide AS (
    FROM lists PIVOT (max(names) FOR column_name IN (
        'learn_code', 'language_worked', 'database_worked', 'platform_worked', 'webframe_worked', 'embedded_worked',
        'misc_tech_worked', 'tools_tech_worked', 'collab_tools_worked', 'op_sys_professional', 'ai_search_worked',
        'ai_tool_using', 'ai_tool_interested', 'ai_tool_not_interested'))
)
SELECT response_id, survey_year, nullif(country, '') AS country, nullif(dev_type, '') AS dev_type, comp_total_usd,
       wide.* EXCLUDE (response_id)
FROM current_rows LEFT JOIN wide USING (response_id)
