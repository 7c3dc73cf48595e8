SELECT tech, site, count(*) AS issue_count, min(kpi_time) AS first_dead, max(kpi_time) AS last_dead
FROM accepted_readings ANTI JOIN entities USING (run_day, site_id, tech)
WHERE dead AND kpi_time IS NOT NULL
GROUP BY tech, site
