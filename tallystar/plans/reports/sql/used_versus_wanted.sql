-- uses: topic_options
WITH taking_part AS (
    FROM topic_options WINDOW own AS (PARTITION BY response_id, topic)
    QUALIFY bool_or(worked) OVER own AND bool_or(wanted) OVER own
)
SELECT topic, option_id, option_name, count(*) FILTER (worked) AS users, count(*) FILTER (worked AND wanted) AS staying,
       count(*) FILTER (NOT worked) AS newcomers, staying / nullif(users, 0) AS retention
FROM taking_part GROUP BY topic, option_id, option_name
