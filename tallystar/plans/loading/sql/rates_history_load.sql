-- uses: rate_quotes
WITH calendar AS (
    SELECT code, unnest(generate_series(min(fetched_at)::DATE, (SELECT max(fetched_at)::DATE FROM fx_snapshots),
                                        INTERVAL 1 DAY)) AS midnight
    FROM rate_quotes GROUP BY code
)
SELECT c.code, midnight::DATE AS rate_date, rate, fetched_at, (midnight::DATE - fetched_at::DATE)::INTEGER AS age_days
FROM calendar c ASOF JOIN rate_quotes q ON q.code = c.code AND q.fetched_at < c.midnight + INTERVAL 1 DAY
