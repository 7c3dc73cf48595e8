WITH lines AS (
    SELECT run_day, site, count(DISTINCT tech) AS techs, count(*) // count(DISTINCT tech) AS copies,
        bool_and(dead) AS blackout, list(tech) FILTER (dead) AS dead_techs
    FROM accepted_readings
    GROUP BY run_day, site, file_id, line_no
)
SELECT run_day, site, max(techs)::INTEGER AS accepted_techs, sum(copies)::BIGINT AS total_rows,
    sum(if(blackout, copies, 0))::BIGINT AS blackout_rows,
    sum(if(NOT blackout AND list_contains(dead_techs, 2), copies, 0))::BIGINT AS partial_2g,
    sum(if(NOT blackout AND list_contains(dead_techs, 3), copies, 0))::BIGINT AS partial_3g,
    sum(if(NOT blackout AND list_contains(dead_techs, 4), copies, 0))::BIGINT AS partial_4g
FROM lines
GROUP BY run_day, site
HAVING count(dead_techs) > 0
