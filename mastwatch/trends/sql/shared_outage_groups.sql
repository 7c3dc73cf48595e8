WITH RECURSIVE dark AS (
    SELECT site, site_id[1] AS region, kpi_time,
        kpi_time - to_hours(row_number() OVER (PARTITION BY site ORDER BY kpi_time)) AS run
    FROM site_hours GROUP BY site, site_id, kpi_time HAVING bool_and(down)
),
blackouts AS (
    SELECT site, region, min(kpi_time) AS first_hour, max(kpi_time) AS last_hour
    FROM dark GROUP BY site, region, run HAVING count(*) >= 2
),
links AS (
    SELECT one.site, other.site AS partner
    FROM blackouts one JOIN blackouts other USING (region, first_hour, last_hour)
    WHERE one.site <> other.site
    GROUP BY ALL HAVING count(*) >= 2
),
reachable(site, member) AS (
    SELECT site, site FROM links
    UNION
    SELECT reachable.site, partner FROM reachable JOIN links ON links.site = member
)
SELECT site, group_site, group_size, link_count
FROM (SELECT site, min(member) AS group_site, count(*) AS group_size FROM reachable GROUP BY site)
JOIN (SELECT site, count(*) AS link_count FROM links GROUP BY site) USING (site)
