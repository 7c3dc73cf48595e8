WITH cells AS (
    SELECT *, CASE
        WHEN is_missing THEN 'missing'
        WHEN number IS NULL THEN 'junk'
        WHEN number = 0 THEN 'zero'
        WHEN number < 0 OR isinf(number) OR (kpi = 'availability' AND number > 100)
            THEN 'impossible'
        ELSE 'positive'
    END AS kind
    FROM (
        SELECT run_day, tech, unnest(['throughput', 'payload', 'availability']) AS kpi,
            unnest(texts) AS text, unnest(numbers) AS number, unnest(missing) AS is_missing
        FROM readings)
),
commonest AS (
    SELECT run_day, tech, kpi, text AS top_junk
    FROM cells WHERE kind = 'junk' GROUP BY run_day, tech, kpi, text
    QUALIFY row_number() OVER (PARTITION BY run_day, tech, kpi ORDER BY count(*) DESC, text) = 1
)
SELECT run_day, tech, kpi,
    count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'junk') AS junk_cells,
    count(*) FILTER (kind = 'zero') AS zero_cells,
    count(*) FILTER (kind = 'impossible') AS impossible_cells,
    count(*) FILTER (kind = 'positive') AS positive_cells,
    min(number) FILTER (kind = 'positive') AS min_positive,
    max(number) FILTER (kind = 'positive') AS max_positive,
    top_junk
FROM cells LEFT JOIN commonest USING (run_day, tech, kpi)
GROUP BY ALL
