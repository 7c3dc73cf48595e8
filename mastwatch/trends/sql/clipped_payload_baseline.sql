WITH RECURSIVE passes(site, tech, hours, kept, number) AS (
    SELECT site, tech, count(*), list(payload), 0 FROM site_hours WHERE payload > 0 GROUP BY ALL
    UNION ALL
    SELECT site, tech, hours, remaining, number + 1
    FROM (
        SELECT *,
            list_filter(kept, lambda v: deviation = 0 OR abs(v - mean) <= 3 * deviation)
                AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
    WHERE len(remaining) < len(kept)
)
SELECT site, tech, len(kept) AS kept_hours, hours - len(kept) AS dropped_hours,
    list_avg(kept) AS mean_kb, list_stddev_pop(kept) AS deviation_kb, number AS rounds
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY site, tech)
