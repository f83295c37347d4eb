-- uses: newest_rows as source_rows, cleaned_rows
WITH answers AS (
    SELECT survey_year, reason,
           unnest(['age', 'country', 'dev_type', 'ed_level', 'employment', 'org_size', 'remote_work']) AS question,
           unnest([age, country, dev_type, ed_level, employment, org_size, remote_work]) AS cell
    FROM cleaned_rows WHERE coalesce(reason, '') NOT IN ('attention_check', 'main_branch', 'employment')
), counted AS (
    SELECT survey_year, question, coalesce(nullif(cell, ''), 'NA') AS answer,
           count(*) AS eligible, count(*) - count(reason) AS accepted
    FROM answers GROUP BY ALL
)
SELECT *, accepted / eligible AS acceptance_rate,
       accepted / eligible * sum(eligible) OVER wave / nullif(sum(accepted) OVER wave, 0) AS representation
FROM counted WINDOW wave AS (PARTITION BY survey_year, question)
