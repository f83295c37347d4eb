-- uses: current_rows
-- The current fact rows in the shape that cleaned_rows reads.
SELECT response_id, country, employment, currency, comp_total, comp_total_usd AS old_usd,
       '' AS attention_check, '' AS main_branch
FROM current_rows
