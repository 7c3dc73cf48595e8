SELECT tech, run_day, file_id, line_no, kpi_time, site, throughput, payload, availability
FROM readings
WHERE availability_off AND payload_off AND (missing[1] OR throughput <= 40.96)
