WITH contents AS (
    SELECT file_id, run_day, file_name, list(line_text ORDER BY line_no) AS texts
    FROM data_lines WHERE kind = 'kpi' GROUP BY ALL
)
SELECT file_id, run_day, file_name, header_ok,
    CASE WHEN header_ok THEN 9 - len(list_intersect(header, kpi_headers)) END::INTEGER
        AS absent_kpis,
    CASE WHEN header_ok THEN list_unique(header) + absent_kpis - 11 END::INTEGER AS extra_columns,
    coalesce(len(texts), 0) AS data_lines,
    (SELECT min(o.file_id) FROM contents o WHERE o.texts = c.texts AND o.file_id < c.file_id)
        AS copy_of
FROM files LEFT JOIN contents c USING (file_id, run_day, file_name), vocabulary
WHERE kind = 'kpi'
