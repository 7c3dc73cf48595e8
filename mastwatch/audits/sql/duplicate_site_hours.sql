WITH lines AS (
    SELECT site, kpi_time, file_id, line_no, count(*) // 3 AS copies,
        list_sort(list(DISTINCT {
            'tech': tech,
            'numbers': list_transform(numbers, lambda n: n + 0),
            'junk': list_transform([1, 2, 3],
                lambda i: CASE WHEN NOT missing[i] AND numbers[i] IS NULL THEN texts[i] END)
        })) AS version
    FROM readings
    WHERE site IS NOT NULL AND kpi_time IS NOT NULL
    GROUP BY site, kpi_time, file_id, line_no
)
SELECT site, kpi_time, sum(copies)::BIGINT AS row_count, count(*) AS line_count,
    count(DISTINCT file_id) AS file_count, count(DISTINCT version) AS version_count
FROM lines
GROUP BY site, kpi_time
HAVING row_count > 1
