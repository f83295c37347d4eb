-- uses: choices
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY bridge, option_id) AS users FROM choices)
SELECT a.bridge AS bridge_a, a.option_id AS option_a, b.bridge AS bridge_b, b.option_id AS option_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT response_id) FROM choices) / (a.users * b.users) AS lift,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.response_id = b.response_id AND (a.bridge, a.option_id) < (b.bridge, b.option_id)
GROUP BY a.bridge, a.option_id, a.users, b.bridge, b.option_id, b.users
