SELECT run_day, site_id, tech FROM accepting
