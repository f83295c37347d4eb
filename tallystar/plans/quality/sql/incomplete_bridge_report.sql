-- uses: current_rows, list_questions
WITH compared AS (
    SELECT response_id, bridge, coalesce(counted, 0) AS item_count, count(DISTINCT option_id) AS links
    FROM (FROM current_rows UNPIVOT INCLUDE NULLS (counted FOR count_column IN (COLUMNS('_count$'))))
    JOIN list_questions USING (count_column)
    LEFT JOIN stored_bridges USING (response_id, bridge)
    GROUP BY ALL
)
SELECT *, if(links > item_count, 'excess', 'absent') AS finding
FROM compared WHERE links > item_count OR (item_count > 0 AND links = 0)
