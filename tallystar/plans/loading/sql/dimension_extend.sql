-- uses: survey_responses as source_rows, named_items
WITH common AS (
    SELECT dimension, item FROM named_items WHERE option_id IS NULL GROUP BY ALL
    HAVING count(DISTINCT response_id) >= greatest(2, (SELECT count(DISTINCT response_id) / 500 FROM source_rows))
)
SELECT dimension, option_id, option_name, false AS is_new FROM answer_options
UNION ALL
SELECT dimension, coalesce(last_id, 0) + row_number() OVER (PARTITION BY dimension ORDER BY item), item, true
FROM common LEFT JOIN (SELECT dimension, max(option_id) AS last_id FROM answer_options GROUP BY ALL) USING (dimension)
