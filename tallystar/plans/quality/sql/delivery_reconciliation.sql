WITH lines AS (
    SELECT delivery_id, count(*) AS copies, landed_at > submitted_at + INTERVAL 168 HOUR AS late,
           row_number() OVER (PARTITION BY response_id ORDER BY delivery_id, line_no) > 1 AS later,
           response_id IN (SELECT response_id FROM stored_respondents) AS known
    FROM survey_responses GROUP BY delivery_id, line_no, response_id, landed_at, submitted_at
)
SELECT delivery_id, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (later) AS later_versions, count(*) FILTER (NOT later AND known) AS revisions,
       count(*) FILTER (NOT later AND NOT known) AS new_responses, count(*) FILTER (late) AS late_rows
FROM lines GROUP BY delivery_id
