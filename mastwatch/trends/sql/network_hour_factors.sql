WITH RECURSIVE sweeps(sweep, site, tech, kpi_time, log, hour_effect) AS (
    SELECT 0, site, tech, kpi_time, ln(throughput), 0::DOUBLE FROM site_hours WHERE throughput > 0
    UNION ALL
    SELECT sweep + 1, site, tech, kpi_time, log,
        median(log - site_effect) OVER (PARTITION BY tech, kpi_time)
    FROM (SELECT *, median(log - hour_effect) OVER (PARTITION BY site, tech) AS site_effect
          FROM sweeps WHERE sweep < 5)
)
SELECT tech, kpi_time, count(*) AS site_count, exp(any_value(hour_effect)) AS hour_factor
FROM sweeps
WHERE sweep = 5
GROUP BY tech, kpi_time
