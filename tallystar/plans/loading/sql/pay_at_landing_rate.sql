-- uses: distinct_rows as source_rows, cleaned_rows, rate_quotes
SELECT delivery_id, line_no, response_id, r.code, fetched_at, rate,
       CASE WHEN isfinite(amount / rate) THEN round(amount / rate, 2) END AS comp_total_usd
FROM cleaned_rows r ASOF LEFT JOIN rate_quotes q ON q.code = r.code AND q.fetched_at <= r.landed_at
