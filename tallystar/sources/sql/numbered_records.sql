-- uses: judged_lines, required_headers
WITH cells AS (
    SELECT object_key, line_no, column_name, nullif(fields[list_position(header, header_name)], '') AS cell
    FROM judged_lines, required_headers
    WHERE reason IS NULL
)
SELECT * REPLACE (response_id::BIGINT AS response_id)
FROM cells PIVOT (max(cell) FOR column_name IN (
    'response_id', 'main_branch', 'attention_check', 'age', 'employment', 'remote_work', 'ed_level', 'years_code',
    'years_code_pro', 'dev_type', 'org_size', 'country', 'currency', 'comp_total', 'ai_select', 'ai_sent', 'ai_acc',
    'ai_complex', 'ai_threat', 'ic_or_pm', 'work_exp', 'industry', 'learn_code', 'language_worked',
    'database_worked', 'platform_worked', 'webframe_worked', 'embedded_worked', 'misc_tech_worked',
    'tools_tech_worked', 'collab_tools_worked', 'op_sys_professional', 'ai_search_worked', 'ai_tool_using',
    'ai_tool_interested', 'ai_tool_not_interested'))
