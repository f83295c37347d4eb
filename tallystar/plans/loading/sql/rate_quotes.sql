-- The positive, finite numbers among the rates of complete replies in dollars.
WITH replies AS (
    SELECT DISTINCT fetched_at, TRY_CAST(payload AS JSON) AS reply FROM fx_snapshots
), entries AS (
    SELECT fetched_at, entry.key AS code, entry.type, TRY_CAST(entry.value::VARCHAR AS DOUBLE) AS rate
    FROM replies, json_each(reply, '$.rates') AS entry
    WHERE (reply ->> '$.base') = 'USD' AND json_type(reply, '$.rates') = 'OBJECT'
)
SELECT code, fetched_at, rate FROM entries WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND rate > 0 AND isfinite(rate)
