SELECT subject, count(*) AS no_of_paintings, rank() OVER (ORDER BY no_of_paintings DESC) AS rnk
FROM clean_work_subject SEMI JOIN artwork USING (work_id)
GROUP BY subject QUALIFY rnk <= 10
