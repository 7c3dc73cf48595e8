SELECT file_id, line_no, run_day, file_name, coalesce(rejection, 'malformed') AS reason, line_text
FROM data_lines ANTI JOIN clean_records USING (file_id, line_no)
WHERE kind = 'kpi'
