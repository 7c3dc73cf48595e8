SELECT run_day,
    count(*) FILTER (counts = 'total') AS total_rows,
    count(*) FILTER (counts = 'coverage') AS coverage_rows,
    count(*) FILTER (counts IN (SELECT rule FROM rules)) AS finding_rows,
    count(*) FILTER (counts = 'sites') AS site_summary_rows
FROM run_days LEFT JOIN (SELECT * FROM counted WHERE landed) USING (run_day)
GROUP BY run_day
