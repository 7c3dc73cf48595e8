SELECT kpi_time, count(DISTINCT site) AS site_count, count(*) AS row_count,
    site_count <= 10900 AS is_low
FROM clean_rows
WHERE kpi_time IS NOT NULL
GROUP BY kpi_time
