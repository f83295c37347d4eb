-- uses: choices
WITH RECURSIVE baskets AS (
    SELECT response_id, bridge || ':' || option_id AS member, dense_rank() OVER (ORDER BY bridge, option_id) AS place
    FROM choices WHERE bridge IN ('RespondentLanguage', 'RespondentDatabase', 'RespondentCloud', 'RespondentWebFramework')
), total AS (
    SELECT count(DISTINCT response_id) AS n FROM baskets
), held AS (
    SELECT response_id, member AS option_set, place, 1 AS set_size FROM baskets
    UNION ALL
    SELECT held.response_id, option_set || ';' || member, baskets.place, set_size + 1
    FROM held JOIN baskets ON baskets.response_id = held.response_id AND baskets.place > held.place
    WHERE set_size < 5
    QUALIFY count(*) OVER (PARTITION BY held.option_set, member) >= greatest(5, (SELECT n / 200 FROM total))
)
SELECT option_set, set_size, count(*) AS respondents, count(*) / (SELECT n FROM total) AS support
FROM held WHERE set_size > 1 GROUP BY option_set, set_size
