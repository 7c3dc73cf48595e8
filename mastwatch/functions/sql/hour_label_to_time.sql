SELECT hour_label, count(*) AS occurrences, kpi_time FROM sheet_cells GROUP BY ALL
