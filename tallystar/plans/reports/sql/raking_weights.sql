-- uses: current_rows
WITH RECURSIVE cells AS (
    SELECT response_id, survey_year, unnest([0, 1, 2]) AS variable,
           coalesce(nullif(unnest([country, age, dev_type]), ''), 'NA') AS value
    FROM current_rows
), margins AS (
    SELECT survey_year, variable, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY variable, value) AS pooled
    FROM cells GROUP BY survey_year, variable, value
), targets AS (
    SELECT survey_year, variable, value, pooled * sum(n) OVER wave / sum(pooled) OVER wave AS target
    FROM margins WINDOW wave AS (PARTITION BY survey_year, variable)
), fitted AS (
    SELECT 0 AS step, response_id, survey_year, 1::DOUBLE AS weight FROM current_rows
    UNION ALL
    SELECT step + 1, response_id, survey_year, weight * target / sum(weight) OVER (PARTITION BY survey_year, value)
    FROM fitted JOIN cells USING (response_id, survey_year) JOIN targets USING (survey_year, variable, value)
    WHERE step < 30 AND variable = step % 3
)
SELECT response_id, survey_year, weight FROM fitted WHERE step = 30
