-- uses: survey_responses as source_rows, cleaned_rows
SELECT response_id, delivery_id, line_no, code, amount, comp_total_usd FROM cleaned_rows
