SELECT run_day, site_id, COLUMNS('^soac_date') FROM site_register
