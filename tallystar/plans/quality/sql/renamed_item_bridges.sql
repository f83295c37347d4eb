-- uses: bridge_tables_load
WITH RECURSIVE steps AS (
    SELECT dimension, old_name, min(new_name) AS new_name FROM option_renames r
    WHERE NOT EXISTS (FROM answer_options o WHERE o.dimension = r.dimension AND o.option_name = r.old_name)
    GROUP BY ALL
), names AS (
    SELECT dimension, option_name AS item, option_id, 0 AS hops FROM answer_options
    UNION ALL
    SELECT names.dimension, old_name, option_id, hops + 1
    FROM names JOIN steps ON steps.dimension = names.dimension AND new_name = item
), reached AS (
    SELECT bridge, response_id, names.option_id, min(hops) AS hops
    FROM named_items JOIN names USING (dimension, item)
    WHERE reason IS NULL AND named_items.option_id IS NULL GROUP BY ALL
)
SELECT * FROM reached ANTI JOIN bridge_tables_load USING (bridge, response_id, option_id)
