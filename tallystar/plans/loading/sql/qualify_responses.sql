-- uses: survey_responses as source_rows, cleaned_rows
SELECT response_id, delivery_id, line_no, age, employment, remote_work, ed_level, years_code, years_code_pro,
       dev_type, org_size, country, currency, comp_total, ai_select, ai_sent, ai_acc, ai_complex, ai_threat,
       ic_or_pm, work_exp, industry, COLUMNS('^(learn_code|.*_worked|op_sys_professional|ai_tool_.*)$')
FROM cleaned_rows
WHERE reason IS NULL OR reason IN ('bad_amount', 'no_rate', 'over_bound')
