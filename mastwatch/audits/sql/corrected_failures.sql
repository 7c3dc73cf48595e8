SELECT site, tech, kpi_time,
    min(delivered_at) AS first_delivered_at,
    first(rules ORDER BY delivered_at, file_id, line_no) AS first_rules,
    max(delivered_at) AS last_delivered_at,
    last(rules ORDER BY delivered_at, file_id, line_no) AS last_rules,
    CASE WHEN last_rules = '' THEN 'cured' WHEN first_rules = '' THEN 'broken' ELSE 'changed' END
        AS outcome
FROM (SELECT *, coalesce(array_to_string(failed, ','), '') AS rules FROM readings)
WHERE site IS NOT NULL AND kpi_time IS NOT NULL
GROUP BY site, tech, kpi_time
HAVING first_rules <> last_rules
