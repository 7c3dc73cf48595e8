SELECT * EXCLUDE (site_id) FROM clean_rows
