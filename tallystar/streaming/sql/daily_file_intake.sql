-- uses: csv_read_by_header as source_rows, named_items
WITH links AS (
    SELECT object_key, count(DISTINCT (bridge, response_id, option_id)) AS n
    FROM named_items WHERE reason IS NULL AND option_id IS NOT NULL GROUP BY ALL
)
SELECT object_key, count(*) AS records, count(*) FILTER (reason IS NULL) AS fact_rows, coalesce(max(n), 0) AS link_rows,
       coalesce(sum(comp_total_usd) FILTER (reason IS NULL), 0) AS usd_sum
FROM cleaned_rows LEFT JOIN links USING (object_key) GROUP BY object_key
