-- uses: paid_rows
WITH bands AS (
    SELECT coalesce(nullif(dev_type, ''), 'NA') AS dev_type, least(years_code // 5 * 5, 30) AS band_start,
           count(*) AS respondents, median(pay) AS median_pay
    FROM paid_rows WHERE years_code >= 0 GROUP BY ALL
)
SELECT *, median_pay / arg_min(median_pay, band_start) OVER (PARTITION BY dev_type) AS pay_index,
       sum(respondents) OVER (PARTITION BY dev_type ORDER BY band_start)
           / sum(respondents) OVER (PARTITION BY dev_type) AS cumulative_share
FROM bands
