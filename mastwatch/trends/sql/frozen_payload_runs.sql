SELECT site, tech, min(kpi_time) AS first_hour, max(kpi_time) AS last_hour,
    count(*) AS hour_count, payload
FROM (
    SELECT *,
        kpi_time - to_hours(row_number() OVER (
            PARTITION BY site, tech, payload ORDER BY kpi_time)) AS run
    FROM site_hours WHERE payload > 0)
GROUP BY site, tech, payload, run
HAVING hour_count >= 3
