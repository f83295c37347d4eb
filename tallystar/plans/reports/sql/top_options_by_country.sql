-- uses: current_rows, choices
WITH located AS (
    SELECT choices.*, coalesce(nullif(country, ''), 'NA') AS country FROM choices JOIN current_rows USING (response_id)
)
SELECT country, bridge, (row_number() OVER (PARTITION BY country, bridge ORDER BY n DESC, option_id))::INTEGER AS place,
       option_id, option_name, n AS respondents, n / answered AS share, world_n / world_answered AS world_share
FROM (SELECT country, bridge, option_id, option_name, count(*) AS n FROM located GROUP BY ALL)
JOIN (SELECT country, bridge, count(DISTINCT response_id) AS answered FROM located GROUP BY ALL) USING (country, bridge)
JOIN (SELECT bridge, option_id, count(*) AS world_n FROM located GROUP BY ALL) USING (bridge, option_id)
JOIN (SELECT bridge, count(DISTINCT response_id) AS world_answered FROM located GROUP BY ALL) USING (bridge)
QUALIFY place <= 5
