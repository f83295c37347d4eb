-- uses: paid_rows
WITH centred AS (
    SELECT response_id, country, pay, ln(pay) AS x, median(ln(pay)) OVER (PARTITION BY country) AS m
    FROM paid_rows WHERE country NOT IN ('', 'NA') QUALIFY count(*) OVER (PARTITION BY country) >= 10
)
SELECT response_id, country, pay, exp(m) AS typical_pay,
       0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY country), 0) AS score
FROM centred QUALIFY abs(score) > 3.5
