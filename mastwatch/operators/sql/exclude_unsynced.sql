SELECT tech, rule, run_day, file_id, line_no, kpi_time, site, site_id,
    throughput, payload, availability, unsync_flag
FROM failures LEFT JOIN sync_cells USING (run_day, site_id, kpi_time)
WHERE unsync_flag IS DISTINCT FROM 1
