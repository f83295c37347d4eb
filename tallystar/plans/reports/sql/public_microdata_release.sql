-- uses: paid_rows
WITH RECURSIVE people AS (
    SELECT *, [coalesce(nullif(x, ''), 'NA') FOR x IN [country, age, dev_type, ed_level, org_size]] AS answers
    FROM paid_rows
), levels AS (
    SELECT response_id, -1 AS hidden_answers, false AS released, answers AS shown FROM people
    UNION ALL
    SELECT response_id, hidden_answers + 1,
           count(*) OVER (PARTITION BY survey_year, answers[: 4 - hidden_answers]) >= 5, answers[: 4 - hidden_answers]
    FROM levels JOIN people USING (response_id) WHERE NOT released AND hidden_answers < 5
)
SELECT survey_year, shown[1] AS country, shown[2] AS age, shown[3] AS dev_type, shown[4] AS ed_level,
       shown[5] AS org_size, hidden_answers, (floor(pay / 10000) * 10000)::INTEGER AS pay_band,
       ai_select, ai_sent, ai_acc, ai_complex, ai_threat
FROM levels JOIN people USING (response_id) WHERE released
