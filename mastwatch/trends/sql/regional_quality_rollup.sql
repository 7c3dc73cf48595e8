SELECT level, if(level >= 1, tech, NULL) AS tech, if(level >= 2, site_id[1], NULL) AS region,
    if(level = 3, run_day, NULL) AS run_day, count(*) AS readings,
    count(*) FILTER (failing) AS failing_readings,
    count(DISTINCT site) FILTER (failing) AS failing_sites,
    count(*) FILTER (NOT failing) / count(*) AS pass_share
FROM open_readings, (VALUES (0), (1), (2), (3)) AS levels(level)
GROUP BY 1, 2, 3, 4
