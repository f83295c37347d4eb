-- uses: list_questions
-- The distinct stored links whose respondent, bridge and option all exist.
SELECT DISTINCT response_id, bridge, option_id, option_name
FROM stored_bridges JOIN list_questions USING (bridge) JOIN answer_options USING (dimension, option_id)
WHERE response_id IN (SELECT response_id FROM stored_respondents)
