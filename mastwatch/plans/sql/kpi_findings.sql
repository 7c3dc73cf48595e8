SELECT tech, rule, run_day, file_id, line_no, kpi_time, site, site_id,
    throughput, payload, availability, COLUMNS('^soac_date'), unsync_flag
FROM findings
