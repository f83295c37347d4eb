-- uses: rows_to_revalue as source_rows, cleaned_rows
WITH located AS (
    SELECT response_id, country, code, amount, old_usd AS pay, median(ln(old_usd)) OVER home AS centre
    FROM cleaned_rows WHERE old_usd > 0 AND old_usd <= 1000000 AND country NOT IN ('', 'NA')
    WINDOW home AS (PARTITION BY country) QUALIFY count(*) OVER home >= 10
), usual AS (
    SELECT country, code FROM located WHERE code IS NOT NULL GROUP BY country, code
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, code) = 1
)
SELECT response_id, country, located.code AS named_code, usual.code AS usual_code, pay,
       round(amount / rate, 2) AS likely_pay
FROM located JOIN usual USING (country) JOIN fx_rates ON fx_rates.code = usual.code
WHERE located.code <> usual.code AND rate > 0 AND abs(ln(pay) - centre) > ln(3)
  AND likely_pay BETWEEN exp(centre) / 3 AND exp(centre) * 3
