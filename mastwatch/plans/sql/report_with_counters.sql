WITH wanted AS (SELECT * FROM findings WHERE rule = 'throughput')
SELECT run_day, tech, coalesce(found, 0) AS findings, coalesce(paired, 0) AS diagnosis_rows,
    coalesce(unmatched, 0) AS unmatched_rows, coalesce(with_traffic, 0) AS traffic_rows
FROM (SELECT * FROM run_days, techs WHERE tech IN (2, 4))
LEFT JOIN (SELECT run_day, tech, count(*) AS found FROM wanted GROUP BY ALL) USING (run_day, tech)
LEFT JOIN (
    SELECT run_day, tech, count(*) AS paired, count(*) FILTER (node IS NULL) AS unmatched,
        count(*) FILTER (greatest(ericsson_volume_kbit, huawei_volume_kbit, nsn_volume_kbit) > 0)
            AS with_traffic
    FROM wanted LEFT JOIN merged_counters USING (tech, site_id, kpi_time)
    GROUP BY ALL
) USING (run_day, tech)
