SELECT tech, run_day, file_id, line_no, kpi_time, site,
    list_contains(failed, 'throughput') AS fails_throughput,
    list_contains(failed, 'payload') AS fails_payload,
    list_contains(failed, 'availability') AS fails_availability,
    dead AS fails_all_kpis
FROM readings
