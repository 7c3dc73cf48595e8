WITH runs AS (
    SELECT site, tech,
        min(kpi_time) AS first_hour, max(kpi_time) AS last_hour, count(*) AS hour_count
    FROM (
        SELECT *,
            kpi_time - to_hours(row_number() OVER (PARTITION BY site, tech ORDER BY kpi_time))
                AS run
        FROM site_hours WHERE down)
    GROUP BY site, tech, run
),
traffic AS (SELECT * FROM site_hours WHERE payload > 0)
SELECT *, (
    SELECT min(kpi_time) FROM traffic t
    WHERE t.site = runs.site AND t.tech = runs.tech AND t.kpi_time > runs.last_hour) AS recovered_at
FROM runs SEMI JOIN traffic USING (site, tech)
