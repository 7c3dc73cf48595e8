SELECT tech, run_day, file_id, line_no, kpi_time, site, throughput, payload, availability
FROM readings
WHERE availability_off AND (throughput > 40.96 OR payload > 0)
