SELECT run_day, kpi_time, count(DISTINCT site) AS site_count,
    row_number() OVER (PARTITION BY run_day ORDER BY kpi_time)::INTEGER AS position
FROM clean_rows
WHERE kpi_time IS NOT NULL
GROUP BY run_day, kpi_time
HAVING site_count <= 10900
