-- uses: current_rows, choices
WITH dated AS (
    SELECT choices.*, survey_year FROM choices JOIN current_rows USING (response_id)
), yearly AS (
    SELECT bridge, option_id, survey_year, option_name, coalesce(n, 0) AS respondents, coalesce(n, 0) / answered AS share,
           (rank() OVER (PARTITION BY bridge, survey_year ORDER BY coalesce(n, 0) DESC))::INTEGER AS year_rank
    FROM (SELECT bridge, survey_year, count(DISTINCT response_id) AS answered FROM dated GROUP BY ALL)
    JOIN list_questions USING (bridge)
    JOIN answer_options USING (dimension)
    LEFT JOIN (SELECT bridge, survey_year, option_id, count(*) AS n FROM dated GROUP BY ALL)
        USING (bridge, survey_year, option_id)
)
SELECT this.*, earlier.share AS previous_share, earlier.year_rank AS previous_rank
FROM yearly this LEFT JOIN yearly earlier
    ON earlier.bridge = this.bridge AND earlier.option_id = this.option_id AND earlier.survey_year = this.survey_year - 1
