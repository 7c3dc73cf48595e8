WITH evidence AS (
    SELECT tech, site_id, kpi_time, sum(volume_kbit)::DOUBLE AS volume,
        volume / sum(active_ms) AS rate
    FROM (
        SELECT * FROM (SELECT DISTINCT * FROM counter_rows WHERE volume_kbit > 0 AND active_ms > 0)
        QUALIFY vendor = min(vendor) OVER (PARTITION BY tech, node, kpi_time))
    GROUP BY tech, site_id, kpi_time
),
estimated AS (
    SELECT *,
        CASE WHEN coalesce(throughput, 0) = 0
             THEN rate * median(nullif(throughput, 0) / rate) OVER series END AS from_rate,
        CASE WHEN coalesce(payload, 0) = 0
             THEN volume * median(nullif(payload, 0) / volume) OVER series END AS from_volume
    FROM site_hours LEFT JOIN evidence USING (tech, site_id, kpi_time)
    WINDOW series AS (PARTITION BY site, tech)
)
SELECT site, tech, kpi_time, coalesce(from_rate, e.throughput) AS throughput,
    coalesce(from_volume, e.payload) AS payload, availability,
    CASE WHEN from_rate IS NOT NULL THEN 'counters'
         WHEN e.throughput IS NULL THEN 'absent' ELSE 'reported' END AS throughput_source,
    CASE WHEN from_volume IS NOT NULL THEN 'counters'
         WHEN e.payload IS NULL THEN 'absent' ELSE 'reported' END AS payload_source
FROM estimated e
