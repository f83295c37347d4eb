-- uses: paid_rows
SELECT response_id, country, pay,
       rank() OVER (PARTITION BY country ORDER BY pay DESC) AS country_rank,
       rank() OVER (ORDER BY pay DESC) AS world_rank,
       cume_dist() OVER (PARTITION BY country ORDER BY pay) AS country_percentile
FROM (SELECT response_id, coalesce(nullif(country, ''), 'NA') AS country, pay FROM paid_rows)
