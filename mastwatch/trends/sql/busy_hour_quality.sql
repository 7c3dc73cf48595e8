SELECT site, tech, kpi_time::DATE AS kpi_day, kpi_time AS busy_hour, throughput, payload,
    availability, payload / sum(payload) OVER day AS payload_share, has_failure
FROM site_hours
WHERE payload > 0
WINDOW day AS (PARTITION BY site, tech, kpi_time::DATE)
QUALIFY row_number() OVER (day ORDER BY payload DESC, kpi_time) = 1
