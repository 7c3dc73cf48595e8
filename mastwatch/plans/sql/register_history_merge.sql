WITH days AS (
    SELECT *,
        run_day - row_number() OVER (PARTITION BY site_id, tech ORDER BY run_day)::INTEGER AS run
    FROM (SELECT DISTINCT site_id, tech, run_day FROM accepting WHERE site_id IS NOT NULL)
)
SELECT site_id, tech, min(run_day) AS valid_from,
    nullif(max(run_day), (SELECT max(run_day) FROM site_register)) AS valid_to,
    count(*)::INTEGER AS day_count
FROM days
GROUP BY site_id, tech, run
