-- uses: survey_responses as source_rows, cleaned_rows
WITH incoming AS (
    SELECT survey_year, response_id FROM cleaned_rows WHERE reason IS NULL
), targets AS (
    SELECT unnest(['append', 'overwrite', 'replace_years']) AS save_mode, * FROM incoming
    UNION ALL
    SELECT unnest(['append', 'ignore', 'error']), survey_year, response_id FROM stored_respondents
    UNION ALL
    SELECT 'replace_years', survey_year, response_id FROM stored_respondents ANTI JOIN incoming USING (survey_year)
)
SELECT save_mode, survey_year, count(*) AS row_count, count(DISTINCT response_id) AS responses,
       save_mode = 'error' AS refused
FROM targets GROUP BY save_mode, survey_year
