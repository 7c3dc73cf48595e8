WITH due AS (
    SELECT run_day, site_id, tech,
        bool_and(coalesce(try_cast(text AS DATE)::VARCHAR = text
            AND try_cast(text AS DATE) > run_day, false)) AS all_ahead
    FROM (SELECT *, unnest(dates) AS text FROM accepting)
    GROUP BY ALL
)
SELECT run_day, tech, site,
    CASE WHEN all_ahead IS NULL THEN 'not_accepted'
         WHEN listed THEN 'deactivated'
         WHEN all_ahead THEN 'future_date' END AS reason,
    count(*) AS readings, sum(payload) AS payload_kb
FROM readings
LEFT JOIN due USING (run_day, site_id, tech)
LEFT JOIN (SELECT DISTINCT run_day, site_id, tech, true AS listed FROM entities)
    USING (run_day, site_id, tech)
WHERE site_id IS NOT NULL AND isfinite(payload) AND payload > 0 AND reason IS NOT NULL
GROUP BY ALL
