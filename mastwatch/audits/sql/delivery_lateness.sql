WITH reports AS (
    SELECT kpi_time::DATE AS kpi_day, site_id[1] AS region, min(run_day) > kpi_time::DATE AS late,
        floor((epoch_us(min(delivered_at)) - epoch_us(kpi_time)) / 1e6)::BIGINT AS delay
    FROM clean_rows
    WHERE site_id IS NOT NULL AND kpi_time IS NOT NULL
    GROUP BY site, site_id, kpi_time
)
SELECT kpi_day, region, len(delays) AS reports, late_reports,
    delays[(len(delays) + 1) // 2] AS median_delay_s,
    delays[(95 * len(delays) + 99) // 100] AS p95_delay_s,
    delays[-1] AS max_delay_s
FROM (
    SELECT kpi_day, region, count(*) FILTER (late) AS late_reports, list_sort(list(delay)) AS delays
    FROM reports GROUP BY ALL)
