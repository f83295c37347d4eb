SELECT DISTINCT * FROM survey_responses
