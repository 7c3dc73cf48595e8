SELECT run_day, tech, site, issue_count,
    row_number() OVER (PARTITION BY run_day, tech ORDER BY site)::INTEGER AS position
FROM dead_counts
