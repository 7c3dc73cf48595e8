WITH owed AS (
    SELECT DISTINCT run_day, site_id, tech, run_day + to_hours(h) AS kpi_time
    FROM accepting ANTI JOIN entities USING (run_day, site_id, tech), range(24) AS hours(h)
    WHERE site_id IS NOT NULL
),
reported AS (
    SELECT site_id, tech, kpi_time, bool_and(dead) AS down,
        max(availability) FILTER (availability > 0 AND availability <= 100) AS measured
    FROM readings GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE WHEN any_flagged THEN 'unsynced' WHEN measured IS NOT NULL THEN 'measured'
             WHEN down THEN 'down' ELSE 'unknown' END AS state,
        CASE state WHEN 'measured' THEN measured WHEN 'down' THEN 0 END AS pct
    FROM owed
    LEFT JOIN sync_hours USING (run_day, site_id, kpi_time)
    LEFT JOIN reported USING (site_id, tech, kpi_time)
)
SELECT site_id, tech, date_trunc('week', run_day)::DATE AS week_start, count(*)::INT AS owed_hours,
    count_if(state = 'unsynced')::INT AS unsynced_hours,
    count_if(state = 'measured')::INT AS measured_hours,
    count_if(state = 'down')::INT AS down_hours,
    count_if(state = 'unknown')::INT AS unknown_hours,
    avg(pct) AS availability_pct,
    avg(coalesce(pct, 0)) FILTER (state <> 'unsynced') AS floor_pct,
    avg(coalesce(pct, 100)) FILTER (state <> 'unsynced') AS ceiling_pct
FROM judged GROUP BY ALL
