SELECT tech, rule, f.run_day, file_id, line_no, f.kpi_time, site, f.site_id,
    if(s.run_day = f.run_day, 'off_the_hour', 'other_folder') AS reason
FROM (SELECT *, unnest(failed) AS rule FROM open_readings) f
JOIN sync_hours s ON s.site_id = f.site_id AND s.kpi_time = date_trunc('hour', f.kpi_time)
WHERE s.all_flagged
