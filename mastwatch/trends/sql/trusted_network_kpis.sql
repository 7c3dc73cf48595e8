WITH trusted AS (
    SELECT * FROM open_readings
    WHERE any_flagged IS NOT true AND NOT failing AND kpi_time IS NOT NULL
        AND isfinite(throughput) AND throughput >= 0 AND isfinite(payload) AND payload >= 0
        AND availability BETWEEN 0 AND 100
    QUALIFY row_number() OVER (
        PARTITION BY site, tech, kpi_time
        ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT kpi_time::DATE AS kpi_day, site_id[1] AS region, tech, count(*) AS readings,
    sum(payload) AS payload_kb,
    sum(throughput * payload) / nullif(sum(payload), 0) AS throughput_kbps,
    avg(availability) AS availability_pct
FROM trusted
GROUP BY ALL
