-- uses: current_rows
SELECT *, comp_total_usd AS pay FROM current_rows WHERE comp_total_usd > 0 AND comp_total_usd <= 1000000
