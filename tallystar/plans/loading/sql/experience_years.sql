-- uses: survey_responses as source_rows, typed_rows
SELECT response_id, delivery_id, line_no, years_code, work_exp FROM typed_rows
