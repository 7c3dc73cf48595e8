WITH absent AS (
    SELECT *, kpi_time - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY kpi_time)) AS run
    FROM (SELECT DISTINCT site_id, run_day + to_hours(h) AS kpi_time
        FROM accepting, range(24) AS t(h))
    ANTI JOIN clean_rows USING (site_id, kpi_time)
    WHERE site_id IS NOT NULL
)
SELECT site_id, min(kpi_time) AS first_hour, max(kpi_time) AS last_hour, count(*) AS hour_count,
    count(*) FILTER (any_flagged) AS unsynced_hours
FROM absent LEFT JOIN sync_hours USING (site_id, kpi_time)
GROUP BY site_id, run
