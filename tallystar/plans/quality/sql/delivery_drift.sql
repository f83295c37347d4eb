-- uses: distinct_rows
WITH cells AS (
    SELECT delivery_id, column_name, coalesce(nullif(cell, ''), 'NA') AS value, count(*) AS n
    FROM distinct_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (country, dev_type, employment, industry, remote_work))
    GROUP BY ALL
), grid AS (
    SELECT delivery_id, column_name, value, coalesce(n, 0) AS here,
           sum(n) OVER (PARTITION BY column_name, value) - coalesce(n, 0) AS elsewhere,
           sum(n) OVER (PARTITION BY column_name, delivery_id) AS own_rows,
           sum(n) OVER (PARTITION BY column_name) AS all_rows
    FROM (SELECT DISTINCT delivery_id, column_name FROM cells)
    JOIN (SELECT DISTINCT column_name, value FROM cells) USING (column_name)
    LEFT JOIN cells USING (delivery_id, column_name, value)
)
SELECT delivery_id, column_name, own_rows::BIGINT AS row_count, sum(if(value = 'NA', here, 0) / own_rows) AS missing_share,
       sum(abs(here / own_rows - elsewhere / nullif(all_rows - own_rows, 0))) / 2 AS distance
FROM grid GROUP BY ALL
