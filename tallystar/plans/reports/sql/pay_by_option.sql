-- uses: paid_rows, choices
SELECT bridge, option_id, option_name, count(*) AS respondents, avg(pay) AS mean_pay, median(pay) AS median_pay
FROM choices JOIN paid_rows USING (response_id) GROUP BY ALL
