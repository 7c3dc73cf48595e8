WITH weeks AS (
    SELECT d.run_day, site_id[1] AS region, site,
        count(DISTINCT r.run_day)::INTEGER AS bad_days, count(*) AS bad_readings
    FROM run_days d JOIN open_readings r ON r.run_day BETWEEN d.run_day - 6 AND d.run_day
    WHERE failing
    GROUP BY ALL HAVING bad_days >= 3
)
SELECT run_day, region,
    row_number() OVER (
        PARTITION BY run_day, region ORDER BY bad_days DESC, bad_readings DESC, site
    )::INTEGER AS position,
    site, bad_days, bad_readings
FROM weeks
QUALIFY position <= 10
