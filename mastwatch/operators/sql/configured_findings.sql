WITH configured AS (
    SELECT * FROM failures WHERE rule <> 'throughput' AND NOT (rule = 'all_kpis' AND tech = 4)
    UNION ALL
    SELECT *, 'throughput' FROM readings WHERE throughput_off AND (payload > 0 OR availability > 0)
)
SELECT tech, rule, run_day, file_id, line_no, kpi_time, site, site_id,
    throughput, payload, availability
FROM configured
JOIN accepting USING (run_day, site_id, tech)
ANTI JOIN entities USING (run_day, site_id)
LEFT JOIN sync_cells USING (run_day, site_id, kpi_time)
WHERE unsync_flag IS DISTINCT FROM 1
