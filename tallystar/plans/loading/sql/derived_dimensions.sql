-- uses: survey_responses as source_rows, named_items
SELECT dimension, item, row_number() OVER (PARTITION BY dimension ORDER BY item) AS id,
       count(DISTINCT (column_name, response_id)) AS links
FROM named_items GROUP BY dimension, item
