SELECT run_day, tech, rule, count(*) FILTER (landed) AS findings_before, count(*) AS findings_after
FROM all_findings
WHERE landed OR run_day = (SELECT max(run_day) FROM files WHERE kind = 'kpi')
GROUP BY ALL
