SELECT tech, run_day, file_id, line_no, kpi_time, site, site_id, throughput, payload, availability,
    round_even(throughput / 8192 * 100, 0) / 100 AS throughput_mbytes,
    states[1] AS throughput_state, states[2] AS payload_state, states[3] AS availability_state
FROM (
    SELECT *, list_transform([1, 2, 3], lambda i: CASE
        WHEN missing[i] THEN 'missing' WHEN numbers[i] IS NULL THEN 'junk' ELSE 'number'
    END) AS states
    FROM readings)
