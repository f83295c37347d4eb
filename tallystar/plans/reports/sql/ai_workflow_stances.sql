-- uses: current_rows, choices
WITH stances AS (
    SELECT response_id, survey_year, option_id, option_name, list(replace(bridge, 'RespondentAIDevWorkflow', '')) AS taken
    FROM choices JOIN current_rows USING (response_id) WHERE starts_with(bridge, 'RespondentAIDevWorkflow') GROUP BY ALL
)
SELECT survey_year, option_id, option_name, count(*) AS respondents, count(*) FILTER (taken = ['Using']) AS using_only,
       count(*) FILTER (taken = ['Interested']) AS interested_only,
       count(*) FILTER (taken = ['NotInterested']) AS not_interested_only, count(*) FILTER (len(taken) > 1) AS mixed
FROM stances GROUP BY ALL
