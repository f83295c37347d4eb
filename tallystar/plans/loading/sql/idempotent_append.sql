-- uses: survey_responses as source_rows, named_items
WITH added AS (
    SELECT * FROM cleaned_rows
    WHERE reason IS NULL AND response_id NOT IN (SELECT response_id FROM stored_respondents)
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY delivery_id DESC, line_no DESC) = 1
), fact AS (
    SELECT response_id, comp_total_usd, true AS is_new FROM added
    UNION ALL SELECT response_id, comp_total_usd, false FROM stored_respondents
), links AS (
    (SELECT response_id, bridge, option_id FROM named_items SEMI JOIN added USING (delivery_id, line_no)
     WHERE option_id IS NOT NULL
     EXCEPT SELECT response_id, bridge, option_id FROM stored_bridges)
    UNION ALL SELECT response_id, bridge, option_id FROM stored_bridges
)
SELECT response_id, is_new, count(*) AS fact_rows, coalesce(max(n), 0) AS link_rows, max(comp_total_usd) AS max_usd
FROM fact LEFT JOIN (SELECT response_id, count(*) AS n FROM links GROUP BY ALL) USING (response_id)
GROUP BY response_id, is_new
