-- uses: topic_options
WITH moves AS (
    SELECT dropped.option_id AS from_option_id, gained.option_id AS to_option_id,
           1 / count(*) OVER (PARTITION BY response_id) AS share
    FROM topic_options dropped JOIN topic_options gained USING (response_id, topic)
    WHERE topic = 'language' AND NOT dropped.wanted AND NOT gained.worked
)
SELECT from_option_id, to_option_id, count(*) AS responses, sum(share) AS weight FROM moves GROUP BY ALL
