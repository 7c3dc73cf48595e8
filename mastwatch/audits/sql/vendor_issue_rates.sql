WITH vendors AS (
    SELECT tech, site_id, kpi_time AS since, min(vendor) AS vendor,
        lead(kpi_time, 1, 'infinity') OVER (PARTITION BY tech, site_id ORDER BY kpi_time) AS until
    FROM counter_rows WHERE kpi_time IS NOT NULL GROUP BY tech, site_id, kpi_time
)
SELECT run_day, r.tech, coalesce(vendor, 'unknown') AS vendor, count(*) AS readings,
    count(*) FILTER (failing) AS failing_readings,
    count(*) FILTER (list_contains(failed, 'throughput')) AS throughput_failures,
    count(*) FILTER (failing) / count(*) AS failing_share
FROM accepted_readings r
LEFT JOIN vendors v
    ON v.tech = r.tech AND v.site_id = r.site_id AND kpi_time >= since AND kpi_time < until
WHERE r.tech IN (2, 4)
GROUP BY ALL
