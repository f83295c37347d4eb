-- uses: list_questions
WITH RECURSIVE steps AS (
    SELECT m.dimension, old_option_id AS option_id, min(new_option_id) AS target
    FROM option_merges m
    JOIN answer_options a ON a.dimension = m.dimension AND a.option_id = old_option_id
    JOIN answer_options b ON b.dimension = m.dimension AND b.option_id = new_option_id
    WHERE old_option_id <> new_option_id GROUP BY ALL
), ends AS (
    SELECT dimension, option_id, target AS merged_into FROM steps s
    WHERE NOT EXISTS (FROM steps n WHERE n.dimension = s.dimension AND n.option_id = s.target)
    UNION
    SELECT s.dimension, s.option_id, merged_into FROM steps s JOIN ends e ON e.dimension = s.dimension AND e.option_id = target
), was AS (
    SELECT bridge, option_id, count(DISTINCT response_id) AS n FROM stored_bridges GROUP BY ALL
), present AS (
    SELECT bridge, coalesce(merged_into, option_id) AS option_id, count(DISTINCT response_id) AS n
    FROM stored_bridges LEFT JOIN list_questions USING (bridge) LEFT JOIN ends USING (dimension, option_id) GROUP BY ALL
)
SELECT bridge, option_id, merged_into, if(merged_into IS NULL, option_name, NULL) AS option_name,
       coalesce(was.n, 0) AS links_before, coalesce(present.n, 0) AS links_after
FROM was FULL JOIN present USING (bridge, option_id)
LEFT JOIN list_questions USING (bridge)
LEFT JOIN ends USING (dimension, option_id)
LEFT JOIN answer_options USING (dimension, option_id)
