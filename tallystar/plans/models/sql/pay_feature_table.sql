-- uses: paid_rows, choices
WITH examples AS (
    SELECT *, response_id % 5 = 0 AS is_test, if(response_id % 5 = 0, NULL, ln(pay)) AS known FROM paid_rows
), flags AS (
    SELECT response_id, string_agg(if(choices.option_id IS NULL, '0', '1'), '' ORDER BY bridge, option_id) AS option_flags
    FROM (SELECT response_id, bridge, option_id FROM examples, list_questions JOIN answer_options USING (dimension))
    LEFT JOIN choices USING (response_id, bridge, option_id) GROUP BY response_id
)
SELECT response_id, is_test, ln(pay) AS log_pay,
       if(years_code >= 0, years_code, coalesce(avg(years_code) FILTER (years_code >= 0 AND NOT is_test) OVER (), 0))
           AS years_code_filled,
       if(work_exp >= 0, work_exp, coalesce(avg(work_exp) FILTER (work_exp >= 0 AND NOT is_test) OVER (), 0))
           AS work_exp_filled,
       (coalesce(sum(known) OVER compatriots, 0) + 10 * coalesce(avg(known) OVER (), 0))
           / (count(known) OVER compatriots + 10) AS country_level,
       coalesce(option_flags, '') AS option_flags
FROM examples LEFT JOIN flags USING (response_id)
WINDOW compatriots AS (PARTITION BY country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
