-- uses: split_lines, required_headers
WITH uses AS (
    SELECT object_key, header_name, len(coalesce(fields, [])) AS width,
           len(list_filter(coalesce(fields, []), lambda field: field = header_name)) AS times
    FROM split_lines, required_headers
    WHERE is_header
), headers AS (
    SELECT object_key,
           coalesce(string_agg(header_name, ';' ORDER BY header_name) FILTER (times = 0), '') AS absent_headers,
           coalesce(string_agg(header_name, ';' ORDER BY header_name) FILTER (times > 1), '') AS repeated_headers,
           (max(width) - sum(times))::BIGINT AS other_headers
    FROM uses GROUP BY object_key
)
SELECT object_key,
       CASE WHEN NOT (starts_with(object_key, 'raw-data/') AND ends_with(object_key, '.csv')) THEN 'ignored'
            WHEN absent_headers || repeated_headers <> '' THEN 'refused' ELSE 'ok' END AS status,
       absent_headers, repeated_headers, other_headers, data_lines
FROM headers JOIN (SELECT object_key, count(*) - 1 AS data_lines FROM export_lines GROUP BY ALL) USING (object_key)
