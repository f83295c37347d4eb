-- The rows of source_rows with their pay in dollars and the first rule they fail; no reason means accepted.
WITH written AS (
    SELECT *,
           nullif(regexp_extract(nullif(currency, 'NA'), '[^[:space:]]+'), '') AS code,
           regexp_replace(comp_total, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
    FROM source_rows
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND (regexp_full_match(bare, '[+-]?[0-9]+') OR contains(bare, '.') OR contains(bare, 'e'))
                 AND isfinite(TRY_CAST(bare AS DOUBLE))
                THEN trunc(TRY_CAST(bare AS DOUBLE)) END AS amount
    FROM written
), converted AS (
    SELECT parsed.*,
           CASE WHEN rate > 0 AND isfinite(rate) THEN
               CASE WHEN isfinite(amount / rate) THEN round(amount / rate, 2) END END AS comp_total_usd
    FROM parsed LEFT JOIN fx_rates ON fx_rates.code = parsed.code
)
SELECT * EXCLUDE (bare),
       CASE WHEN attention_check IS DISTINCT FROM 'Apples' THEN 'attention_check'
            WHEN main_branch IS DISTINCT FROM 'I am a developer by profession' THEN 'main_branch'
            WHEN coalesce(employment, '') NOT IN ('Employed, full-time', 'Employed, part-time',
                'Independent contractor, freelancer, or self-employed') THEN 'employment'
            WHEN coalesce(comp_total, 'NA') = 'NA' THEN 'no_pay'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN comp_total_usd IS NULL THEN 'no_rate'
            WHEN comp_total_usd > 1000000 THEN 'over_bound' END AS reason
FROM converted
