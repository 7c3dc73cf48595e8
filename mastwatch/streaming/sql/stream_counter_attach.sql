SELECT run_day, file_id, line_no, kpi_time, site, vendor, node, volume_kbit, active_ms
FROM failures LEFT JOIN counter_rows USING (tech, site_id, kpi_time)
WHERE tech = 4 AND rule = 'throughput'
