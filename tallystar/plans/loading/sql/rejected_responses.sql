-- uses: survey_responses as source_rows, cleaned_rows
SELECT response_id, delivery_id, line_no, reason, currency, comp_total FROM cleaned_rows WHERE reason IS NOT NULL
