SELECT tech, round_even(throughput / 8192 * 100, 0) / 100 AS throughput_mbytes,
    count(*) AS occurrences, min(throughput) AS min_kbps, max(throughput) AS max_kbps
FROM readings
GROUP BY ALL
