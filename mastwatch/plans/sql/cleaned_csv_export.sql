SELECT run_day, file_id, line_no, kpi_time, nullif(site, '') AS site,
    CASE WHEN NOT list_contains(missing_tokens, COLUMNS('.*_[234]g$'))
         THEN COLUMNS('.*_[234]g$') END AS "\0",
    nullif(remark, '') AS remark
FROM clean_rows, vocabulary
