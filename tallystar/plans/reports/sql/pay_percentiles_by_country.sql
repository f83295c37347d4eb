-- uses: paid_rows
WITH bands AS (
    SELECT survey_year, coalesce(nullif(country, ''), 'NA') AS country, count(*) AS respondents,
           quantile_cont(pay, 0.1) AS p10, quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50,
           quantile_cont(pay, 0.75) AS p75, quantile_cont(pay, 0.9) AS p90
    FROM paid_rows GROUP BY ALL
)
SELECT bands.*, bands.p50 / earlier.p50 AS median_ratio
FROM bands LEFT JOIN bands earlier ON earlier.country = bands.country AND earlier.survey_year = bands.survey_year - 1
