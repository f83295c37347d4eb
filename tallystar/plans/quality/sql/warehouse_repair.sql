-- uses: choices
SELECT response_id, kept_row_no, coalesce(fact_rows - 1, 0) AS fact_rows_removed, coalesce(kept, 0) AS links_kept,
       coalesce(links, 0) - coalesce(kept, 0) AS links_removed
FROM (SELECT response_id, max(row_no) AS kept_row_no, count(*) AS fact_rows FROM stored_respondents GROUP BY ALL)
FULL JOIN (SELECT response_id, count(*) AS links FROM stored_bridges GROUP BY ALL) USING (response_id)
LEFT JOIN (SELECT response_id, count(*) AS kept FROM choices GROUP BY ALL) USING (response_id)
