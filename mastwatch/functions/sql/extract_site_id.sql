SELECT source, name, count(*) AS occurrences,
    nullif(regexp_extract(name, '[A-Z][0-9]{4}'), '') AS site_id
FROM (
    SELECT 'kpi_hourly' AS source, site AS name FROM kpi_hourly
    UNION ALL SELECT 'deactivated_list', moentityname FROM deactivated_list
    UNION ALL SELECT 'unsync_matrix', site_id FROM unsync_matrix)
GROUP BY source, name
