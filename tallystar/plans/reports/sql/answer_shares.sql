-- uses: current_rows
WITH people AS (
    SELECT * REPLACE (coalesce(nullif(dev_type, ''), 'NA') AS dev_type) FROM current_rows
), counts AS (
    SELECT survey_year, dev_type, question, answer, count(*) AS respondents
    FROM people UNPIVOT (answer FOR question IN (age, employment, remote_work, ed_level, org_size, ic_or_pm, industry,
                                                 ai_select, ai_sent, ai_acc, ai_complex, ai_threat))
    WHERE answer NOT IN ('', 'NA') GROUP BY ALL
)
SELECT counts.*, respondents / sum(respondents) OVER asked AS share, sum(respondents) OVER asked / n AS response_rate
FROM counts JOIN (SELECT survey_year, dev_type, count(*) AS n FROM people GROUP BY ALL) USING (survey_year, dev_type)
WINDOW asked AS (PARTITION BY survey_year, dev_type, question)
