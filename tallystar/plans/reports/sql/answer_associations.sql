-- uses: current_rows
WITH answers AS (
    SELECT response_id, question, answer
    FROM current_rows UNPIVOT (answer FOR question IN (age, ai_select, ai_sent, country, dev_type, ed_level, industry,
                                                       org_size, remote_work))
    WHERE answer NOT IN ('', 'NA')
), cells AS (
    SELECT a.question AS question_a, b.question AS question_b, a.answer AS x, b.answer AS y, count(*) AS observed
    FROM answers a JOIN answers b ON a.response_id = b.response_id AND a.question < b.question GROUP BY ALL
), grid AS (
    SELECT question_a, question_b, x, y, coalesce(observed, 0) AS seen,
           with_x * with_y / sum(observed) OVER (PARTITION BY question_a, question_b) AS expected
    FROM (SELECT question_a, question_b, x, sum(observed) AS with_x FROM cells GROUP BY ALL)
    JOIN (SELECT question_a, question_b, y, sum(observed) AS with_y FROM cells GROUP BY ALL) USING (question_a, question_b)
    LEFT JOIN cells USING (question_a, question_b, x, y)
)
SELECT question_a, question_b, sum(seen)::BIGINT AS respondents, sum(pow(seen - expected, 2) / expected) AS chi_square,
       sqrt(chi_square / nullif(respondents * (least(count(DISTINCT x), count(DISTINCT y)) - 1), 0)) AS cramers_v
FROM grid GROUP BY question_a, question_b
