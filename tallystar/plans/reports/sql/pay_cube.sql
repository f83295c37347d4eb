-- uses: paid_rows
SELECT survey_year, country, dev_type, remote_work,
       count(*) AS respondents, avg(pay) AS mean_pay, min(pay) AS min_pay, max(pay) AS max_pay
FROM (SELECT survey_year, coalesce(nullif(COLUMNS('^(country|dev_type|remote_work)$'), ''), 'NA') AS "\1", pay
      FROM paid_rows)
GROUP BY CUBE (survey_year, country, dev_type, remote_work) HAVING count(*) > 0
