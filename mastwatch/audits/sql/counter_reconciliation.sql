WITH recomputed AS (
    SELECT tech, site_id, kpi_time, 1000 * sum(volume_kbit) / sum(active_ms) AS counter_kbps,
        count(DISTINCT node) AS node_count
    FROM (SELECT DISTINCT * FROM counter_rows WHERE volume_kbit >= 0 AND active_ms > 0)
    GROUP BY ALL
)
SELECT site, tech, kpi_time, if(coalesce(throughput, 0) = 0, 'absent', 'differs') AS status,
    throughput AS reported_kbps, counter_kbps, node_count
FROM site_hours JOIN recomputed USING (tech, site_id, kpi_time)
WHERE counter_kbps > 0 AND abs(coalesce(throughput, 0) - counter_kbps) > 0.2 * counter_kbps
