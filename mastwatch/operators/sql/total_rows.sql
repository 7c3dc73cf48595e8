SELECT run_day, count(file_id) AS total_rows
FROM run_days LEFT JOIN clean_rows USING (run_day)
GROUP BY run_day
