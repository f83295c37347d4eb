-- uses: rows_to_revalue as source_rows, cleaned_rows
SELECT response_id, old_usd, comp_total_usd AS new_usd,
       CASE WHEN comp_total_usd IS NULL THEN 'unconvertible'
            WHEN comp_total_usd > 1000000 THEN 'over_bound'
            WHEN isfinite(old_usd) AND abs(comp_total_usd - old_usd) < 0.005 THEN 'same'
            ELSE 'restated' END AS outcome
FROM cleaned_rows
