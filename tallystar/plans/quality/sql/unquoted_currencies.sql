-- uses: survey_responses as source_rows, cleaned_rows, rate_quotes
SELECT code, count(DISTINCT response_id) AS responses, min(delivery_id) AS first_delivery_id,
       rate AS last_rate, fetched_at AS last_fetched_at
FROM cleaned_rows
LEFT JOIN (FROM rate_quotes QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY code)) USING (code)
WHERE reason = 'no_rate' AND code IS NOT NULL
GROUP BY ALL
