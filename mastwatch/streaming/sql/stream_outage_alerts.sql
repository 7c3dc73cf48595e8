WITH bad_hours AS (
    SELECT DISTINCT site, tech, kpi_time FROM accepted_readings
    WHERE dead AND kpi_time = date_trunc('hour', kpi_time)
)
SELECT site, tech, min(kpi_time) AS first_hour, min(kpi_time) + INTERVAL 2 HOURS AS alert_hour,
    max(kpi_time) AS last_hour
FROM (
    SELECT *,
        kpi_time - to_hours(row_number() OVER (PARTITION BY site, tech ORDER BY kpi_time)) AS run
    FROM bad_hours)
GROUP BY site, tech, run
HAVING count(*) >= 3
