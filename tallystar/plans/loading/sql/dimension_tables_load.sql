-- uses: list_questions
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY min(option_id)) AS id, option_name AS name
FROM answer_options WHERE dimension IN (SELECT dimension FROM list_questions)
GROUP BY dimension, option_name
