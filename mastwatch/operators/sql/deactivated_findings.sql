SELECT rule, run_day, file_id, line_no, kpi_time, site, site_id, moentityname, admin_state
FROM failures
JOIN accepting USING (run_day, site_id, tech)
JOIN entities USING (run_day, site_id, tech)
