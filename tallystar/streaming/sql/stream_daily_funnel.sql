-- uses: distinct_rows as source_rows, cleaned_rows
SELECT coalesce(submitted_at, landed_at)::DATE AS submit_date, count(*) AS received,
       count(*) FILTER (reason IS NULL OR reason IN ('bad_amount', 'no_rate', 'over_bound')) AS qualified,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(*) FILTER (landed_at > submitted_at + INTERVAL 168 HOUR) AS late,
       avg(comp_total_usd) FILTER (reason IS NULL) AS mean_usd
FROM cleaned_rows GROUP BY ALL
