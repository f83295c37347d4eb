-- uses: csv_read_by_header as source_rows, named_items
WITH links AS (
    SELECT DISTINCT bridge, response_id, option_id FROM named_items WHERE reason IS NULL AND option_id IS NOT NULL
)
SELECT 'Respondent' AS table_name, count(*) AS row_count, count(DISTINCT response_id) AS responses,
       NULL::BIGINT AS option_ids, coalesce(sum(comp_total_usd), 0) AS usd_sum
FROM cleaned_rows WHERE reason IS NULL
UNION ALL
SELECT bridge, count(option_id), count(DISTINCT response_id), count(DISTINCT option_id), NULL
FROM list_questions LEFT JOIN links USING (bridge) GROUP BY bridge
UNION ALL
SELECT dimension, count(option_id), NULL, count(DISTINCT option_id), NULL
FROM (SELECT DISTINCT dimension FROM list_questions) LEFT JOIN answer_options USING (dimension) GROUP BY dimension
