SELECT site, tech, kpi_time, throughput, payload, availability,
    array_to_string(failed, ',') AS rules
FROM readings
WHERE site IS NOT NULL AND kpi_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, tech
    ORDER BY kpi_time DESC, delivered_at DESC, file_id DESC, line_no DESC) = 1
