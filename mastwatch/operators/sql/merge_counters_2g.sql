SELECT node, kpi_time, site_id, COLUMNS('^(ericsson|huawei|nsn)_')
FROM merged_counters
WHERE tech = 2
