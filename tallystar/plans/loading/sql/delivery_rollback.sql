-- uses: distinct_rows as source_rows, named_items, required_headers
WITH filled AS (
    UNPIVOT (SELECT delivery_id, count(*) AS size, count(COLUMNS(* EXCLUDE (delivery_id))) FROM source_rows GROUP BY ALL)
    ON COLUMNS(* EXCLUDE (delivery_id, size)) INTO NAME column_name VALUE cells
), broken AS (
    SELECT delivery_id FROM filled SEMI JOIN required_headers USING (column_name) WHERE size >= 10 AND cells = 0
), was AS (
    FROM cleaned_rows
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY delivery_id DESC, line_no DESC) = 1 AND reason IS NULL
), present AS (
    FROM cleaned_rows ANTI JOIN broken USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY delivery_id DESC, line_no DESC) = 1 AND reason IS NULL
)
SELECT response_id,
       CASE WHEN p.delivery_id IS NULL THEN 'removed'
            WHEN p.delivery_id = was.delivery_id AND p.line_no = was.line_no THEN 'kept' ELSE 'restored' END AS outcome,
       p.delivery_id, p.line_no, p.comp_total_usd,
       (SELECT count(DISTINCT (bridge, option_id)) FROM named_items i
        WHERE i.delivery_id = p.delivery_id AND i.line_no = p.line_no AND option_id IS NOT NULL) AS links
FROM was FULL JOIN present p USING (response_id)
