WITH registered AS (SELECT * FROM failures JOIN accepting USING (run_day, site_id, tech)),
stages AS (
    SELECT run_day, tech, rule, 1 AS stage FROM failures
    UNION ALL SELECT run_day, tech, rule, 2 FROM registered
    UNION ALL SELECT run_day, tech, rule, 3
        FROM registered ANTI JOIN entities USING (run_day, site_id, tech)
    UNION ALL SELECT run_day, tech, rule, 4 FROM findings
)
SELECT run_day, tech, rule,
    count(*) FILTER (stage = 1) AS failures, count(*) FILTER (stage = 2) AS after_register,
    count(*) FILTER (stage = 3) AS after_deactivation, count(*) FILTER (stage = 4) AS findings
FROM run_days CROSS JOIN techs CROSS JOIN rules LEFT JOIN stages USING (run_day, tech, rule)
GROUP BY ALL
