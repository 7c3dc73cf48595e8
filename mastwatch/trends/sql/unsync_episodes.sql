WITH runs AS (
    SELECT site_id, min(kpi_time) AS first_hour, max(kpi_time) AS last_hour, count(*) AS hour_count
    FROM (
        SELECT *,
            kpi_time - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY kpi_time)) AS run
        FROM sync_hours WHERE any_flagged)
    GROUP BY site_id, run
)
SELECT *, (
    SELECT count(*) FROM failures f
    WHERE f.site_id = runs.site_id
        AND f.kpi_time >= first_hour AND f.kpi_time < last_hour + INTERVAL 1 HOUR) AS failures
FROM runs
