-- uses: current_rows, choices
WITH rules AS (
    SELECT bridge, option_id,
           CASE bridge WHEN 'RespondentDatabase' THEN 'any' WHEN 'RespondentCloud' THEN 'none' ELSE 'all' END AS rule
    FROM choices WHERE bridge IN ('RespondentLanguage', 'RespondentOS', 'RespondentDatabase', 'RespondentCloud')
    GROUP BY bridge, option_id
    QUALIFY row_number() OVER (PARTITION BY bridge ORDER BY count(*) DESC, option_id) <= if(rule = 'any', 3, 1)
)
SELECT response_id, country, comp_total_usd, count(*) FILTER (rule = 'any') AS any_of_chosen
FROM choices JOIN rules USING (bridge, option_id) JOIN current_rows USING (response_id)
GROUP BY ALL
HAVING any_of_chosen > 0 AND count(*) FILTER (rule = 'none') = 0
   AND count(*) FILTER (rule = 'all') = (SELECT count(*) FROM rules WHERE rule = 'all')
