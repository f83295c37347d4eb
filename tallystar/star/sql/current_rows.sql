-- The last stored row of every respondent.
SELECT * FROM stored_respondents QUALIFY row_no = max(row_no) OVER (PARTITION BY response_id)
