-- uses: survey_responses as source_rows, typed_rows
SELECT response_id, delivery_id, line_no, COLUMNS('_count$') FROM typed_rows
