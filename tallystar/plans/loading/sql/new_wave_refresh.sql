-- uses: numbered_records as source_rows, named_items
WITH dated AS (
    SELECT DISTINCT object_key, regexp_extract(object_key, '([0-9]{4})-[0-9]{2}-[0-9]{2}', 1)::INTEGER AS survey_year
    FROM source_rows WHERE regexp_matches(object_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), fact AS (
    SELECT response_id, survey_year, comp_total_usd AS pay, '' AS object_key, row_no FROM stored_respondents
    UNION ALL
    SELECT response_id, survey_year, comp_total_usd, object_key, line_no
    FROM cleaned_rows JOIN dated USING (object_key) WHERE reason IS NULL
), paid AS (
    FROM fact QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY object_key DESC, row_no DESC) = 1
                  AND pay > 0 AND pay <= 1000000
), links AS (
    SELECT response_id, bridge, option_id FROM stored_bridges
    UNION
    SELECT response_id, bridge, option_id FROM named_items JOIN dated USING (object_key) WHERE reason IS NULL
), chosen AS (
    SELECT *, count(DISTINCT response_id) OVER (PARTITION BY survey_year, bridge) AS answered
    FROM paid JOIN links USING (response_id)
    JOIN list_questions USING (bridge) JOIN answer_options USING (dimension, option_id)
)
SELECT survey_year, bridge, option_id, count(*) AS respondents, count(*) / max(answered) AS share, median(pay) AS median_pay
FROM chosen GROUP BY ALL
