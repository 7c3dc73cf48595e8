SELECT tech, vendor, kpi_time::DATE AS kpi_day, count(*) AS row_count,
    count(*) FILTER (site_id IS NULL OR kpi_time IS NULL) AS unmatchable_rows,
    count(*) FILTER (volume_kbit IS NULL OR active_ms IS NULL) AS incomplete_rows,
    count(*) FILTER (volume_kbit < 0 OR active_ms < 0 OR (volume_kbit > 0 AND active_ms = 0))
        AS impossible_rows,
    count(DISTINCT kpi_time || node) FILTER (copies > 1) AS repeated_hours,
    count(DISTINCT kpi_time || node) FILTER (volumes > 1 OR times > 1) AS conflicting_hours
FROM (
    SELECT *, count(*) OVER same AS copies, count(DISTINCT volume_kbit) OVER same AS volumes,
        count(DISTINCT active_ms) OVER same AS times
    FROM counter_rows
    WINDOW same AS (PARTITION BY tech, vendor, node, kpi_time))
GROUP BY ALL
