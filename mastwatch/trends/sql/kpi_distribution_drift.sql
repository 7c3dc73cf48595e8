WITH binned AS (
    SELECT run_day, site_id[1] AS region, tech, kpi,
        CASE WHEN isfinite(number) AND number > 0 THEN floor(log2(number) + 0.5) END AS bin
    FROM (SELECT *, unnest(['throughput', 'payload', 'availability']) AS kpi,
              unnest(numbers) AS number
          FROM readings WHERE site_id IS NOT NULL)
),
histograms AS (
    SELECT d.run_day, region, tech, kpi,
        count(*) FILTER (b.run_day = d.run_day) AS today,
        count(*) FILTER (b.run_day < d.run_day) AS earlier,
        sum(today) OVER all_bins AS readings, sum(earlier) OVER all_bins AS baseline
    FROM run_days d JOIN binned b ON b.run_day BETWEEN d.run_day - 7 AND d.run_day
    GROUP BY d.run_day, region, tech, kpi, bin
    WINDOW all_bins AS (PARTITION BY d.run_day, region, tech, kpi)
)
SELECT run_day, region, tech, kpi,
    readings::BIGINT AS readings, baseline::BIGINT AS baseline_readings,
    sum(abs(today / readings - earlier / baseline)) / 2 AS shifted_share
FROM histograms
WHERE readings > 0 AND baseline > 0
GROUP BY ALL
