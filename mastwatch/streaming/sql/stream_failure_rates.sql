SELECT date_trunc('hour', kpi_time) - to_hours(back) AS period_start, site_id[1] AS region, tech,
    count(*) AS readings, count(*) FILTER (failing) AS failing_readings,
    count(*) FILTER (failing) / count(*) AS failing_share
FROM (
    SELECT DISTINCT file_id, line_no, tech, kpi_time, site_id, failing FROM readings
    WHERE site_id IS NOT NULL AND delivered_at <= kpi_time + INTERVAL 24 HOURS), range(6) AS t(back)
GROUP BY ALL
