-- uses: survey_responses as source_rows, named_items
WITH stored AS (
    SELECT survey_year, 'Respondent' AS table_name, response_id, NULL FROM cleaned_rows WHERE reason IS NULL
    UNION ALL
    SELECT DISTINCT survey_year, bridge, response_id, option_id FROM named_items
    WHERE reason IS NULL AND option_id IS NOT NULL
), sizes AS (
    SELECT survey_year, table_name, count(*) AS row_count, count(DISTINCT response_id) AS responses
    FROM stored GROUP BY ALL
)
SELECT 'stopped' AS phase, * FROM sizes WHERE survey_year < (SELECT max(survey_year) FROM survey_responses)
UNION ALL
SELECT 'resumed', * FROM sizes
