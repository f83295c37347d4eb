-- uses: response_history, rejected_responses, csv_line_quarantine
WITH asked AS (
    SELECT response_id, min(requested_at) AS requested_at FROM erasure_requests GROUP BY ALL
), held AS (
    SELECT 1 AS part, response_id FROM stored_respondents
    UNION ALL SELECT 2, response_id FROM stored_bridges
    UNION ALL SELECT 3, response_id FROM response_history
    UNION ALL SELECT 4, response_id FROM rejected_responses
    UNION ALL SELECT 5, (SELECT min(response_id) FROM asked
                         WHERE list_contains(string_split(replace(line_text, '"', ''), ','), response_id::VARCHAR))
              FROM csv_line_quarantine
    UNION ALL SELECT 0, response_id FROM asked
    UNION ALL SELECT 0, NULL
)
SELECT asked.response_id, requested_at,
       count(*) FILTER (part = 1) AS fact_rows, count(*) FILTER (part = 2) AS link_rows,
       count(*) FILTER (part = 3) AS history_rows, count(*) FILTER (part = 4) AS rejected_rows,
       count(*) FILTER (part = 5) AS quarantined_lines
FROM held LEFT JOIN asked ON asked.response_id = held.response_id GROUP BY ALL
