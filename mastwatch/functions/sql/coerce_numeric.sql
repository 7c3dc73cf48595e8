SELECT cell, count(*) AS occurrences, number,
    CASE WHEN is_missing THEN 'missing' WHEN number IS NULL THEN 'junk' ELSE 'number' END AS state
FROM (
    SELECT unnest(texts) AS cell, unnest(numbers) AS number, unnest(missing) AS is_missing
    FROM readings)
GROUP BY cell, number, is_missing
