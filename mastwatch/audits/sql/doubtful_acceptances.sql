SELECT run_day, site_id, tech, min(day) AS due_on, count(*) - count(day) AS unreadable_dates
FROM (
    SELECT *, CASE WHEN try_cast(text AS DATE)::VARCHAR = text THEN text::DATE END AS day
    FROM (SELECT *, unnest(dates) AS text FROM accepting))
WHERE site_id IS NOT NULL
GROUP BY ALL
HAVING due_on IS NULL OR due_on > run_day
