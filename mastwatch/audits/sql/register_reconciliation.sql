SELECT run_day, site_id, 'unregistered' AS status, count(*) AS kpi_rows,
    0::BIGINT AS register_rows, min(site) AS first_site
FROM clean_rows ANTI JOIN site_register USING (run_day, site_id)
WHERE site_id IS NOT NULL
GROUP BY run_day, site_id
UNION ALL
SELECT run_day, site_id, 'silent', 0, count(*), NULL
FROM site_register
SEMI JOIN accepting USING (run_day, site_id)
ANTI JOIN clean_rows USING (run_day, site_id)
GROUP BY run_day, site_id
