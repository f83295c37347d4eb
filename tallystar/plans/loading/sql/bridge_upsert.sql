-- uses: newest_rows as source_rows, named_items
WITH wanted AS (
    SELECT bridge, response_id, option_id FROM named_items WHERE reason IS NULL AND option_id IS NOT NULL
), held AS (
    SELECT bridge, response_id, option_id FROM stored_bridges SEMI JOIN source_rows USING (response_id)
)
SELECT *, 'insert' AS change_kind FROM (FROM wanted EXCEPT FROM held)
UNION ALL
SELECT *, 'delete' FROM (FROM held EXCEPT FROM wanted)
