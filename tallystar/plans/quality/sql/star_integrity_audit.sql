-- uses: list_questions
WITH fact AS (
    SELECT 'Respondent' AS table_name, count(*) AS checked_rows, count(*) - count(DISTINCT response_id) AS repeated_key,
           count(*) FILTER (comp_total_usd IS NULL OR NOT isfinite(comp_total_usd) OR comp_total_usd > 1000000) AS bad_pay
    FROM stored_respondents
), bridges AS (
    SELECT q.bridge AS table_name, count(b.bridge) AS checked_rows,
           count(b.bridge) - count(DISTINCT b.response_id || ':' || b.option_id) AS repeated_key,
           count(b.bridge) FILTER (b.response_id NOT IN (SELECT response_id FROM stored_respondents)) AS orphan_response,
           count(b.bridge) - count(o.option_id) AS dangling_option
    FROM list_questions q
    LEFT JOIN stored_bridges b ON b.bridge = q.bridge
    LEFT JOIN answer_options o ON o.dimension = q.dimension AND o.option_id = b.option_id
    GROUP BY q.bridge
), dimensions AS (
    SELECT dimension AS table_name, count(option_id) AS checked_rows,
           count(option_id) - count(DISTINCT option_name) AS repeated_name
    FROM (SELECT DISTINCT dimension FROM list_questions) LEFT JOIN answer_options USING (dimension) GROUP BY dimension
)
SELECT table_name, check_name, checked_rows, violations
FROM (FROM fact UNION ALL BY NAME FROM bridges UNION ALL BY NAME FROM dimensions)
UNPIVOT (violations FOR check_name IN (repeated_key, bad_pay, orphan_response, dangling_option, repeated_name))
