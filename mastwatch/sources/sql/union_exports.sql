SELECT * EXCLUDE (file_name), NULL::TIMESTAMP AS delivered_at, file_name FROM clean_records
UNION ALL BY NAME
SELECT * FROM kpi_hourly
