WITH counts AS (SELECT run_day, site, tech, rule, count(*) AS size FROM findings GROUP BY ALL),
compared AS (
    SELECT run_day, site, tech, rule,
        coalesce(today.size, 0) AS findings_today, coalesce(earlier.size, 0) AS findings_before
    FROM counts today
    FULL JOIN (SELECT * REPLACE (run_day + 1 AS run_day) FROM counts) earlier
        USING (run_day, site, tech, rule)
)
SELECT *, CASE
    WHEN findings_before = 0 THEN 'new'
    WHEN findings_today > 0 THEN 'persisting'
    WHEN EXISTS (FROM clean_rows r WHERE r.run_day = c.run_day AND r.site = c.site) THEN 'cleared'
    ELSE 'silent'
END AS status
FROM compared c
WHERE run_day IN (FROM run_days) AND run_day - 1 IN (FROM run_days)
