SELECT run_day, tech, site, site_id, issue_count, COLUMNS('^soac_date')
FROM dead_counts
JOIN accepting USING (run_day, site_id, tech)
ANTI JOIN entities USING (run_day, site_id, tech)
