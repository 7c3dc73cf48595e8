SELECT tech, states[1] AS throughput_state, states[2] AS payload_state,
    states[3] AS availability_state, count(*) AS readings, array_to_string(failed, ',') AS rules
FROM (
    SELECT *, list_transform([1, 2, 3], lambda i: CASE
        WHEN missing[i] THEN 'missing'
        WHEN numbers[i] IS NULL THEN 'junk'
        WHEN numbers[i] <= 0 THEN 'not_positive'
        WHEN i = 1 AND numbers[i] <= 40.96 THEN 'dead_band'
        ELSE 'positive'
    END) AS states
    FROM readings)
GROUP BY ALL
