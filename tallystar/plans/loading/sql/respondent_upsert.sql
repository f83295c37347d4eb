-- uses: newest_rows as source_rows, typed_rows, current_rows
SELECT response_id, if(response_id IN (SELECT response_id FROM current_rows), 'updated', 'inserted') AS outcome,
       survey_year, country, dev_type, years_code, language_count, comp_total_usd
FROM typed_rows WHERE reason IS NULL
UNION ALL
SELECT response_id, 'deleted', NULL, NULL, NULL, NULL, NULL, NULL
FROM typed_rows SEMI JOIN current_rows USING (response_id) WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 'kept', survey_year, country, dev_type, years_code, language_count, comp_total_usd
FROM current_rows ANTI JOIN typed_rows USING (response_id)
