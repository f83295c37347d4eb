-- uses: raking_weights, choices
WITH chosen AS (
    SELECT * FROM choices JOIN raking_weights USING (response_id)
), answered AS (
    SELECT bridge, survey_year, count(*) AS people, sum(weight) AS total, sum(weight * weight) AS squares
    FROM (SELECT DISTINCT response_id, bridge, survey_year, weight FROM chosen) GROUP BY ALL
), users AS (
    SELECT bridge, option_id, survey_year, option_name, count(*) AS respondents, sum(weight) AS held
    FROM chosen GROUP BY ALL
)
SELECT users.* EXCLUDE (held), respondents / people AS share,
       CASE WHEN respondents = people THEN 1 ELSE held / total END AS weighted_share,
       total * total / squares AS effective_respondents,
       1.96 * sqrt(weighted_share * (1 - weighted_share) / effective_respondents) AS margin
FROM users JOIN answered USING (bridge, survey_year)
