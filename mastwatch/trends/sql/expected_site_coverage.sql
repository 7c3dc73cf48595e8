SELECT kpi_time, count(*) AS expected_sites, count(reported) AS reporting_sites,
    count(*) FILTER (any_flagged AND reported IS NULL) AS unsynced_sites,
    reporting_sites / expected_sites AS reporting_share
FROM (SELECT DISTINCT site_id, run_day + to_hours(h) AS kpi_time FROM accepting, range(24) AS t(h))
LEFT JOIN (SELECT DISTINCT site_id, kpi_time, true AS reported FROM clean_rows)
    USING (site_id, kpi_time)
LEFT JOIN sync_hours USING (site_id, kpi_time)
WHERE site_id IS NOT NULL
GROUP BY kpi_time
