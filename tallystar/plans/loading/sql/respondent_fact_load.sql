-- uses: survey_responses as source_rows, typed_rows
SELECT response_id, age, employment, remote_work, ed_level, years_code, years_code_pro, dev_type, org_size, country,
       currency, comp_total, COLUMNS('_count$'), ai_select, ai_sent, ai_acc, ai_complex, ai_threat, ic_or_pm,
       work_exp, industry, comp_total_usd
FROM typed_rows WHERE reason IS NULL
