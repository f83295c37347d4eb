-- uses: paid_rows, list_questions
WITH cells AS (
    FROM (SELECT response_id, ln(pay) AS log_pay, COLUMNS('^(years_code|work_exp|.*_count)$')::DOUBLE FROM paid_rows)
    UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (response_id))))
), variables AS (
    SELECT count_column AS variable FROM list_questions UNION SELECT unnest(['log_pay', 'years_code', 'work_exp'])
), measured AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(*) AS n,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
                THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.response_id = b.response_id AND a.variable < b.variable GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS respondents, correlation
FROM (SELECT a.variable AS variable_a, b.variable AS variable_b FROM variables a JOIN variables b ON a.variable < b.variable)
LEFT JOIN measured USING (variable_a, variable_b)
