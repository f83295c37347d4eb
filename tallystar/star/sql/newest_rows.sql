-- The newest row of every response.
SELECT * FROM survey_responses
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY delivery_id DESC, line_no DESC) = 1
