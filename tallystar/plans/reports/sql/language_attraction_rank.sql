-- uses: language_switch_flows
WITH RECURSIVE nodes AS (
    SELECT option_id, option_name, count(*) OVER () AS n FROM answer_options WHERE dimension = 'ProgrammingLanguage'
), chances AS (
    SELECT a.option_id AS here, b.option_id AS there,
           coalesce(0.15 / a.n + 0.85 * coalesce(weight, 0) / sum(weight) OVER (PARTITION BY a.option_id), 1 / a.n) AS chance
    FROM nodes a CROSS JOIN nodes b
    LEFT JOIN language_switch_flows ON from_option_id = a.option_id AND to_option_id = b.option_id
), walk AS (
    SELECT 0 AS step, option_id, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, there, sum(score * chance) FROM walk JOIN chances ON here = option_id WHERE step < 200 GROUP BY ALL
)
SELECT option_id, option_name, score FROM walk JOIN nodes USING (option_id) WHERE step = 200
