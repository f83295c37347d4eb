-- uses: paid_rows, choices
WITH answers AS (
    SELECT country, survey_year, bridge, response_id, ln(pay) AS x, list(option_id) AS chosen
    FROM choices JOIN paid_rows USING (response_id) WHERE country NOT IN ('', 'NA') GROUP BY ALL
), gaps AS (
    SELECT country, survey_year, bridge, option_id, count(*) FILTER (list_contains(chosen, option_id)) AS users,
           avg(x) FILTER (list_contains(chosen, option_id)) - avg(x) FILTER (NOT list_contains(chosen, option_id)) AS gap
    FROM answers JOIN (SELECT DISTINCT bridge, option_id FROM choices) USING (bridge) GROUP BY ALL
)
SELECT bridge, option_id, count(*) AS strata, sum(users)::BIGINT AS users, exp(sum(gap * users) / sum(users)) AS pay_ratio
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
