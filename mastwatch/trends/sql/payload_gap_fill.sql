WITH known AS (
    SELECT *, lead(payload) OVER series AS next_payload,
        date_diff('hour', kpi_time, lead(kpi_time) OVER series)::INTEGER - 1 AS gap_hours
    FROM site_hours WHERE payload IS NOT NULL
    WINDOW series AS (PARTITION BY site, tech ORDER BY kpi_time)
),
filled AS (
    SELECT site, tech, kpi_time + to_hours(step) AS kpi_time,
        payload + (next_payload - payload) * step / (gap_hours + 1) AS payload, gap_hours
    FROM known, range(1, 7) AS steps(step)
    WHERE gap_hours BETWEEN step AND 6
)
SELECT filled.*, down IS NOT NULL AS had_reading
FROM filled LEFT JOIN site_hours USING (site, tech, kpi_time)
