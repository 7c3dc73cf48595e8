WITH listed AS (
    SELECT run_day, site_id, 'register' AS fact FROM site_register
    UNION ALL SELECT run_day, site_id, 'deactivated' FROM entities
    UNION ALL SELECT run_day, site_id, 'accepts ' || tech FROM accepting
    UNION ALL SELECT run_day, site_id, if(any_flagged, 'unsynced', 'in sync') FROM sync_hours
)
SELECT run_day, site_id,
    count(*) FILTER (fact = 'register') AS register_rows,
    count(*) FILTER (fact = 'deactivated') AS deactivated_rows,
    count(*) FILTER (fact = 'unsynced')::INTEGER AS unsynced_hours,
    bool_or(fact = 'accepts 2') AND deactivated_rows = 0 AS in_scope_2g,
    bool_or(fact = 'accepts 3') AS in_scope_3g,
    bool_or(fact = 'accepts 4') AS in_scope_4g
FROM listed
WHERE site_id IS NOT NULL
GROUP BY run_day, site_id
