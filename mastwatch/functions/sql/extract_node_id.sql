SELECT tech, vendor, node, count(*) AS occurrences,
    nullif(regexp_extract(node, '[A-Z][0-9]{4}[A-Z]'), '') AS node_id
FROM counter_rows
GROUP BY tech, vendor, node
