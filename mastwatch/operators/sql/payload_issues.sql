SELECT tech, run_day, file_id, line_no, kpi_time, site, throughput, payload, availability
FROM readings
WHERE payload_off AND throughput > 40.96
