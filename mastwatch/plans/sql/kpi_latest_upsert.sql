SELECT site, kpi_time, COLUMNS('_[234]g$'), delivered_at, file_id, line_no
FROM clean_rows
WHERE site IS NOT NULL AND kpi_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, kpi_time ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1
