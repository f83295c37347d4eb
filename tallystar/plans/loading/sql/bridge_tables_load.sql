-- uses: survey_responses as source_rows, named_items
SELECT DISTINCT bridge, response_id, option_id FROM named_items WHERE reason IS NULL AND option_id IS NOT NULL
