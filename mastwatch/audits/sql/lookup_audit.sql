SELECT *, count(*) AS row_count
FROM (
    SELECT 'site_register' AS list_name, run_day,
        CASE WHEN regexp_full_match(site_id, '[A-Z][0-9]{4}') THEN 'repeated_id' ELSE 'bad_id' END
            AS problem,
        site_id AS entry
    FROM site_register
    UNION ALL
    SELECT 'deactivated_list', run_day, 'bad_id', moentityname FROM entities WHERE site_id IS NULL
    UNION ALL
    SELECT 'unsync_matrix', run_day, if(site_id IS NULL, 'bad_id', 'repeated_id'),
        coalesce(site_id, name)
    FROM sheet_rows
    UNION ALL
    SELECT 'unsync_matrix', run_day, 'wrong_total', name FROM sheet_rows
    WHERE daily_summation IS DISTINCT FROM len(list_filter(flags, lambda flag: flag = 1)))
GROUP BY ALL
HAVING problem <> 'repeated_id' OR row_count > 1
