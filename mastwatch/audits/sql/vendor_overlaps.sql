SELECT tech, node, count(DISTINCT kpi_time) AS overlap_hours,
    min(kpi_time) AS first_time, max(kpi_time) AS last_time,
    string_agg(DISTINCT one.vendor, ',' ORDER BY one.vendor) AS vendor_list
FROM counter_rows one JOIN counter_rows other USING (tech, node, kpi_time)
WHERE one.vendor <> other.vendor
GROUP BY tech, node
