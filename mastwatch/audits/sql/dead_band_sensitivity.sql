WITH limits(setting, limit_kbps) AS (
    VALUES (1, 0::DOUBLE), (2, 8), (3, 40.96), (4, 128), (5, 1024)
),
counts AS (
    SELECT setting, tech, rule, limit_kbps,
        count(*) FILTER (CASE rule
            WHEN 'payload' THEN payload_off AND throughput > limit_kbps
            WHEN 'availability' THEN availability_off AND (throughput > limit_kbps OR payload > 0)
            ELSE availability_off AND payload_off AND (missing[1] OR throughput <= limit_kbps)
        END) AS failures
    FROM limits CROSS JOIN rules CROSS JOIN techs LEFT JOIN accepted_readings USING (tech)
    WHERE rule <> 'throughput'
    GROUP BY ALL
)
SELECT *, failures - max(failures) FILTER (setting = 3) OVER (PARTITION BY tech, rule) AS change
FROM counts
