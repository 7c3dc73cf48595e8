SELECT d.run_day, position, replace(title, '#', coalesce(t.tech::VARCHAR, '')) AS sheet,
    if(position = 1, 17, count(c.counts)) AS row_count
FROM run_days d CROSS JOIN tests t
JOIN (VALUES
    ('total', 'Test Result Summary'),
    ('coverage', 'Count check - less than 10900'),
    ('throughput', 'Throughput #g issues'),
    ('payload', 'Payload #g issues'),
    ('availability', 'Availability #g issues'),
    ('all_kpis', 'All #g KPIs issues'),
    ('sites', 'Summarized #g Sites with issues')) AS titles(holds, title) ON holds = t.counts
LEFT JOIN (SELECT * FROM counted WHERE landed) c
    ON c.run_day = d.run_day AND c.counts = t.counts AND c.tech IS NOT DISTINCT FROM t.tech
GROUP BY d.run_day, position, sheet
