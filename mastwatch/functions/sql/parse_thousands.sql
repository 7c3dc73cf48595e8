SELECT cell, count(*) AS occurrences, replace(cell, ',', '') AS bare
FROM (SELECT unnest(texts) AS cell FROM readings)
WHERE cell LIKE '%,%'
GROUP BY cell
