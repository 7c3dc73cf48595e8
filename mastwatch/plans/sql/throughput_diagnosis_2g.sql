SELECT run_day, file_id, line_no, kpi_time, site, site_id, throughput, payload, node,
    COLUMNS('^(ericsson|huawei|nsn)_')
FROM findings LEFT JOIN merged_counters USING (tech, site_id, kpi_time)
WHERE tech = 2 AND rule = 'throughput'
