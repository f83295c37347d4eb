-- uses: newest_rows as source_rows, typed_rows
SELECT response_id, delivery_id, line_no, reason IS NULL AS accepted, country,
       if(reason IS NULL, comp_total_usd, NULL) AS comp_total_usd, if(reason IS NULL, language_count, NULL) AS language_count
FROM typed_rows
