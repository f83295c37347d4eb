-- uses: newest_rows as source_rows, named_items
SELECT bridge, option_id, count(*) AS respondents, avg(comp_total_usd) AS mean_pay
FROM (SELECT DISTINCT bridge, option_id, response_id, comp_total_usd FROM named_items
      WHERE reason IS NULL AND comp_total_usd > 0 AND option_id IS NOT NULL)
GROUP BY ALL
