SELECT tech, rule, run_day, file_id, line_no, kpi_time, site, site_id,
    throughput, payload, availability
FROM failures ANTI JOIN entities USING (run_day, site_id, tech)
