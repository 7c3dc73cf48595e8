WITH counts AS (
    SELECT region, kpi_time, count(DISTINCT site) AS site_count
    FROM (SELECT DISTINCT site_id[1] AS region FROM clean_rows WHERE site_id IS NOT NULL)
    CROSS JOIN (SELECT run_day + to_hours(h) AS kpi_time FROM run_days, range(24) AS t(h))
    LEFT JOIN (SELECT site, site_id[1] AS region, kpi_time FROM clean_rows) USING (region, kpi_time)
    GROUP BY ALL
)
SELECT *, max(site_count) OVER (
    PARTITION BY region ORDER BY kpi_time
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS recent_peak
FROM counts
QUALIFY 10 * site_count < 9 * recent_peak
