-- uses: survey_responses as source_rows, named_items
SELECT bridge, item, count(DISTINCT response_id) AS responses, min(delivery_id) AS first_delivery_id
FROM named_items WHERE reason IS NULL AND option_id IS NULL GROUP BY ALL
