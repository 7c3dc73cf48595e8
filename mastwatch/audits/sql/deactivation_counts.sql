WITH candidates AS (
    SELECT run_day, site_id, tech, rule AS result_name FROM failures
    UNION ALL SELECT run_day, site_id, tech, 'site_summary' FROM dead_counts
),
paired AS (
    SELECT run_day, result_name, moentityname IS NOT NULL AS excluded
    FROM candidates
    JOIN accepting USING (run_day, site_id, tech)
    LEFT JOIN entities USING (run_day, site_id, tech)
    WHERE tech = 2
),
results(result_name) AS (SELECT rule FROM rules UNION ALL SELECT 'site_summary')
SELECT run_day, result_name, count(excluded) AS before_rows,
    count(*) FILTER (excluded) AS excluded_rows, count(*) FILTER (NOT excluded) AS after_rows
FROM run_days CROSS JOIN results LEFT JOIN paired USING (run_day, result_name)
GROUP BY ALL
