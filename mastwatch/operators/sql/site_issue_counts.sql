SELECT run_day, tech, site, issue_count FROM dead_counts
