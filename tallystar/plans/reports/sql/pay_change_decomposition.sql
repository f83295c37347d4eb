-- uses: paid_rows
WITH answers AS (
    UNPIVOT (SELECT survey_year, pay, coalesce(nullif(COLUMNS(
        '^(age|country|dev_type|ed_level|employment|org_size|remote_work)$'), ''), 'NA') AS '\1' FROM paid_rows)
    ON COLUMNS(* EXCLUDE (survey_year, pay)) INTO NAME factor VALUE answer
), cells AS (
    SELECT survey_year, factor, answer, avg(ln(pay)) AS m,
           count(*) / sum(count(*)) OVER (PARTITION BY survey_year, factor) AS s
    FROM answers GROUP BY survey_year, factor, answer
), paired AS (
    SELECT survey_year, factor, coalesce(a.s, 0) AS s0, coalesce(b.s, 0) AS s1,
           coalesce(a.m, b.m) AS m0, coalesce(b.m, a.m) AS m1
    FROM (SELECT * REPLACE (survey_year + 1 AS survey_year) FROM cells) a
    FULL JOIN cells b USING (survey_year, factor, answer)
)
SELECT survey_year, factor, sum(s1 * m1 - s0 * m0) AS total_change,
       sum((s1 - s0) * (m0 + m1) / 2) AS mix_effect, sum((m1 - m0) * (s0 + s1) / 2) AS pay_effect
FROM paired
WHERE survey_year IN (SELECT survey_year FROM paid_rows INTERSECT SELECT survey_year + 1 FROM paid_rows)
GROUP BY ALL
