SELECT tech, rule, run_day, file_id, line_no, kpi_time, site, site_id,
    CASE
        WHEN site_id IS NULL THEN 'no_site_id'
        WHEN NOT EXISTS (FROM site_register l WHERE l.run_day = f.run_day AND l.site_id = f.site_id)
            THEN 'unregistered'
        WHEN NOT EXISTS (FROM accepting l
            WHERE l.run_day = f.run_day AND l.site_id = f.site_id AND l.tech = f.tech)
            THEN 'not_accepted'
        WHEN EXISTS (FROM entities l
            WHERE l.run_day = f.run_day AND l.site_id = f.site_id AND l.tech = f.tech)
            THEN 'deactivated'
        ELSE 'out_of_sync'
    END AS reason
FROM failures f ANTI JOIN findings USING (file_id, line_no, tech, rule)
