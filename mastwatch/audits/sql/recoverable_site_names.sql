WITH retyped AS (
    SELECT * REPLACE (regexp_extract(translate(site,
        'abcdefghijklmnopqrstuvwxyz٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹０１２３４５６７８９',
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ012345678901234567890123456789'), '[A-Z][0-9]{4}') AS site_id)
    FROM readings WHERE site_id IS NULL
)
SELECT run_day, site, site_id AS likely_site_id, count(*) AS readings,
    count(*) FILTER (failing) AS failing_readings
FROM retyped SEMI JOIN accepting USING (run_day, site_id, tech)
WHERE site_id <> ''
GROUP BY ALL
