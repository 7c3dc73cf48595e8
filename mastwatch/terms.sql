WITH
techs(tech) AS (VALUES (2), (3), (4)),
rules(rule) AS (VALUES ('throughput'), ('payload'), ('availability'), ('all_kpis')),
run_days AS (SELECT DISTINCT run_day FROM kpi_hourly),

-- The ways of writing "no value", and the nine KPI headers in table order.
vocabulary AS (
    SELECT
        ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null', 'None'] AS missing_tokens,
        ['2G_EGPRS_LLC_THROUGHPUT_IR(Kbps)', '2G_PAYLOAD_LLC_TOTAL_KBYTE_IR(KB)',
         '2G_TCH_AVAILABILITY_IR(%)', '3G_Throughput_HS_DC_NodeB_kbps_IR(%)',
         '3G_PAYLOAD_TOTAL_3G_KBYTE_IR(KB)', '3G Cell_Avail_Sys_IR(%)',
         '4G_Throughput_UE_DL_kbps_IR(Kbps)', '4G_PAYLOAD_TOTAL_KBYTE_IR(KB)',
         '4G_CELL_AVAIL_SYS_IR'] AS kpi_headers
),
node_headers(node_header, vendor, tech) AS (
    VALUES ('Ericsson_ENodeB', 'ericsson', 4), ('Huawei_LTE_eNodeB', 'huawei', 4),
           ('NSN_FDD_LNBTS', 'nsn', 4), ('Ericsson_BTS', 'ericsson', 2),
           ('Huawei_BTS', 'huawei', 2), ('NSN_BTS', 'nsn', 2)
),

-- Delivered files, their data lines, and the named cells of their records.
split_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN file_name NOT LIKE '%/%' THEN 'kpi'
             WHEN file_name LIKE 'counters/%' THEN 'counters'
             WHEN file_name LIKE 'unsync/%' THEN 'unsync' END AS kind,
        CASE WHEN file_name LIKE 'unsync/%' THEN 1 ELSE 2 END AS header_line,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
        END AS fields
    FROM (
        SELECT * REPLACE (
            CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END
            AS line_text)
        FROM export_lines)
    WHERE file_name LIKE '%.csv'
),
files AS NOT MATERIALIZED (
    SELECT *,
        coalesce(CASE kind
            WHEN 'kpi' THEN list_has_all(header, ['Time', 'SITE'])
            WHEN 'unsync' THEN list_contains(header, 'site_id')
            ELSE list_contains(header, 'Time')
                AND len(list_intersect(header, (SELECT list(node_header) FROM node_headers))) = 1
        END, false) AS header_ok
    FROM (
        SELECT file_id, run_day, file_name, kind,
            any_value(fields) FILTER (line_no = header_line) AS header
        FROM split_lines WHERE kind IS NOT NULL GROUP BY ALL)
),
data_lines AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN NOT header_ok THEN 'no_header'
             WHEN cells IS NULL THEN 'bad_quotes'
             WHEN len(cells) > len(header) THEN 'too_many_fields'
             WHEN kind <> 'unsync' AND time_text IS DISTINCT FROM kpi_time::VARCHAR THEN 'bad_time'
        END AS rejection
    FROM (
        SELECT *, cells[list_position(header, 'Time')] AS time_text,
            try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS kpi_time
        FROM (
            SELECT f.*, line_no, line_text,
                list_transform(
                    fields, lambda f: CASE WHEN NOT list_contains(missing_tokens, f) THEN f END
                ) AS cells
            FROM split_lines JOIN files f USING (file_id, run_day, file_name), vocabulary
            WHERE line_no > header_line AND line_text <> ''))
),
kpi_records AS NOT MATERIALIZED (
    SELECT run_day, file_id, file_name, line_no, kpi_time,
        cells[list_position(header, 'SITE')] AS site,
        cells[list_position(header, 'Remark')] AS remark,
        list_transform(kpi_headers, lambda name: cells[list_position(header, name)]) AS kpis
    FROM data_lines, vocabulary
    WHERE kind = 'kpi' AND rejection IS NULL
),
clean_records AS NOT MATERIALIZED (
    SELECT run_day, file_id, line_no, kpi_time, site,
        kpis[1] AS egprs_llc_throughput_ir_kbps_2g, kpis[2] AS payload_llc_total_kbyte_ir_kb_2g,
        kpis[3] AS tch_availability_ir_2g, kpis[4] AS throughput_hs_dc_nodeb_kbps_ir_3g,
        kpis[5] AS payload_total_3g_kbyte_ir_kb_3g, kpis[6] AS cell_avail_sys_ir_3g,
        kpis[7] AS throughput_ue_dl_kbps_ir_kbps_4g, kpis[8] AS payload_total_kbyte_ir_kb_4g,
        kpis[9] AS cell_avail_sys_ir_4g, remark, file_name
    FROM kpi_records
    WHERE coalesce(kpis[7], '') NOT LIKE '%-,%'
),
named_cells AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(replace(cell, ',', ''),
                ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *')
             THEN try_cast(replace(cell, ',', '') AS DOUBLE) END AS number
    FROM (
        SELECT d.*, name, cells[list_position(header, name)] AS cell
        FROM data_lines d, unnest(list_distinct(header)) AS names(name)
        WHERE rejection IS NULL)
),
counter_cells AS NOT MATERIALIZED (
    SELECT run_day, file_id, file_name, line_no, name AS counter_name, vendor, tech,
        cells[list_position(header, node_header)] AS node, kpi_time, number AS counter_value
    FROM named_cells JOIN node_headers ON list_contains(header, node_header)
    WHERE kind = 'counters' AND name NOT IN ('Time', node_header)
),
sheet_cells AS NOT MATERIALIZED (
    SELECT file_id, line_no, name AS hour_label,
        cells[list_position(header, 'site_id')] AS site_name,
        nullif(regexp_extract(site_name, '[A-Z][0-9]{4}'), '') AS site_id,
        CASE WHEN regexp_matches(name, '^[0-9]{10}') AND name NOT LIKE '0000%'
             THEN try_strptime(name[1:10], '%Y%m%d%H') END AS kpi_time,
        CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS unsync_flag
    FROM named_cells
    WHERE kind = 'unsync' AND name NOT IN ('site_id', 'DAILY_SUMMATION')
),

-- Readings and failures. Those that are "landed" come from kpi_hourly, the others from exports.
clean_rows AS NOT MATERIALIZED (
    SELECT *, nullif(regexp_extract(site, '[A-Z][0-9]{4}'), '') AS site_id
    FROM kpi_hourly
    WHERE coalesce(throughput_ue_dl_kbps_ir_kbps_4g, '') NOT LIKE '%-,%'
),
raw_readings AS NOT MATERIALIZED (
    SELECT landed, run_day, delivered_at, file_id, line_no, kpi_time, site, tech,
        nullif(regexp_extract(site, '[A-Z][0-9]{4}'), '') AS site_id,
        CASE tech
            WHEN 2 THEN [egprs_llc_throughput_ir_kbps_2g, payload_llc_total_kbyte_ir_kb_2g,
                         tch_availability_ir_2g]
            WHEN 3 THEN [throughput_hs_dc_nodeb_kbps_ir_3g, payload_total_3g_kbyte_ir_kb_3g,
                         cell_avail_sys_ir_3g]
            WHEN 4 THEN [throughput_ue_dl_kbps_ir_kbps_4g, payload_total_kbyte_ir_kb_4g,
                         cell_avail_sys_ir_4g]
        END AS texts
    FROM (SELECT true AS landed, * FROM clean_rows
          UNION ALL BY NAME SELECT false AS landed, * FROM clean_records), techs
),
parsed_readings AS NOT MATERIALIZED (
    SELECT *, numbers[1] AS throughput, numbers[2] AS payload, numbers[3] AS availability,
        missing[1] OR numbers[1] <= 0 AS throughput_off,
        missing[2] OR numbers[2] <= 0 AS payload_off,
        missing[3] OR numbers[3] <= 0 AS availability_off
    FROM (
        SELECT r.*,
            list_transform(texts, lambda t: t IS NULL OR list_contains(missing_tokens, t))
                AS missing,
            list_transform(texts, lambda t: CASE WHEN regexp_full_match(replace(t, ',', ''),
                ' *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)) *')
                THEN try_cast(replace(t, ',', '') AS DOUBLE) END) AS numbers
        FROM raw_readings r, vocabulary)
),
all_readings AS NOT MATERIALIZED (
    SELECT *, list_contains(failed, 'all_kpis') AS dead, len(failed) > 0 AS failing
    FROM (
        SELECT *, list_filter([
            CASE WHEN availability_off AND payload_off AND (missing[1] OR throughput <= 40.96)
                 THEN 'all_kpis' END,
            CASE WHEN availability_off AND (throughput > 40.96 OR payload > 0)
                 THEN 'availability' END,
            CASE WHEN payload_off AND throughput > 40.96 THEN 'payload' END,
            CASE WHEN throughput_off AND payload > 0 THEN 'throughput' END
        ], lambda rule: rule IS NOT NULL) AS failed
        FROM parsed_readings)
),
all_failures AS NOT MATERIALIZED (SELECT *, unnest(failed) AS rule FROM all_readings),
readings AS (SELECT * FROM all_readings WHERE landed),
failures AS (SELECT * FROM all_failures WHERE landed),
site_hours AS (
    SELECT site, tech, kpi_time, any_value(site_id) AS site_id,
        max(throughput) FILTER (isfinite(throughput) AND throughput >= 0) AS throughput,
        max(payload) FILTER (isfinite(payload) AND payload >= 0) AS payload,
        max(availability) FILTER (isfinite(availability) AND availability >= 0) AS availability,
        bool_and(dead) AS down, bool_or(failing) AS has_failure
    FROM readings
    WHERE site IS NOT NULL AND kpi_time = date_trunc('hour', kpi_time)
    GROUP BY site, tech, kpi_time
),
dead_counts AS (
    SELECT run_day, tech, site, site_id, count(kpi_time) AS issue_count
    FROM readings WHERE dead AND site IS NOT NULL GROUP BY ALL
),

-- What the lists say.
accepting AS (
    SELECT * FROM (
        SELECT *, list_filter(CASE tech
            WHEN 2 THEN [soac_date_2g]
            WHEN 3 THEN [soac_date_u2100, soac_date_u900]
            WHEN 4 THEN [soac_date_l1800, soac_date_l2600, soac_date_l900]
        END, lambda d: d IS NOT NULL) AS dates
        FROM site_register, techs)
    WHERE len(dates) > 0
),
entities AS (
    SELECT *, nullif(regexp_extract(moentityname, '[A-Z][0-9]{4}'), '') AS site_id, 2 AS tech
    FROM deactivated_list
),
sheet_rows AS (
    SELECT run_day, site_id AS name, daily_summation,
        nullif(regexp_extract(site_id, '[A-Z][0-9]{4}'), '') AS site_id,
        [h00, h01, h02, h03, h04, h05, h06, h07, h08, h09, h10, h11,
         h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23] AS flags
    FROM unsync_matrix
),
sync_cells AS (
    SELECT run_day, site_id, run_day + to_hours(h) AS kpi_time, flags[h + 1] AS unsync_flag
    FROM sheet_rows, range(24) AS hours(h)
),
sync_hours AS (
    SELECT run_day, site_id, kpi_time,
        bool_or(coalesce(unsync_flag, 0) = 1) AS any_flagged,
        bool_and(coalesce(unsync_flag, 0) = 1) AS all_flagged
    FROM sync_cells WHERE site_id IS NOT NULL GROUP BY ALL
),
accepted_readings AS (SELECT * FROM readings SEMI JOIN accepting USING (run_day, site_id, tech)),
open_readings AS (
    SELECT * FROM accepted_readings
    ANTI JOIN entities USING (run_day, site_id, tech)
    LEFT JOIN sync_hours USING (run_day, site_id, kpi_time)
    WHERE all_flagged IS NOT true
),
all_findings AS NOT MATERIALIZED (
    SELECT * FROM all_failures
    JOIN accepting USING (run_day, site_id, tech)
    ANTI JOIN entities USING (run_day, site_id, tech)
    LEFT JOIN sync_cells USING (run_day, site_id, kpi_time)
    WHERE unsync_flag IS DISTINCT FROM 1
),
findings AS (SELECT * FROM all_findings WHERE landed),

-- The tests of the summary, and one row for each thing that a test counts.
tests AS (
    SELECT 1 AS position, 'Total Rows' AS test, NULL AS tech, 'total' AS counts
    UNION ALL SELECT 2, 'Rows with count issue', NULL, 'coverage'
    UNION ALL SELECT 5 * tech - 8 + place, replace(label, '#', tech::VARCHAR), tech, counts
    FROM techs, (VALUES
        (1, 'Rows with #g throughput issue: ', 'throughput'),
        (2, 'Rows with #g payload issue: ', 'payload'),
        (3, 'Rows with #g availability issue: ', 'availability'),
        (4, 'Rows with all #g KPIs issue: ', 'all_kpis'),
        (5, 'Sites with all #g KPIs issue: ', 'sites')) AS labels(place, label, counts)
),
counted AS NOT MATERIALIZED (
    SELECT landed, run_day, NULL AS tech, 'total' AS counts FROM all_readings WHERE tech = 2
    UNION ALL
    SELECT landed, run_day, NULL, 'coverage' FROM all_readings WHERE kpi_time IS NOT NULL
    GROUP BY landed, run_day, kpi_time HAVING count(DISTINCT site) <= 10900
    UNION ALL
    SELECT landed, run_day, tech, rule FROM all_findings
    UNION ALL
    SELECT landed, run_day, tech, 'sites'
    FROM (SELECT DISTINCT landed, run_day, tech, site, site_id FROM all_readings WHERE dead)
    JOIN accepting USING (run_day, site_id, tech)
    ANTI JOIN entities USING (run_day, site_id, tech)
),

-- Vendor counters.
counter_rows AS (
    SELECT *, nullif(regexp_extract(node, '[A-Z][0-9]{4}'), '') AS site_id
    FROM (
        SELECT 4, 'ericsson', * FROM counters_4g_ericsson
        UNION ALL SELECT 4, 'huawei', * FROM counters_4g_huawei
        UNION ALL SELECT 4, 'nsn', * FROM counters_4g_nsn
        UNION ALL SELECT 2, 'ericsson', * FROM counters_2g_ericsson
        UNION ALL SELECT 2, 'huawei', * FROM counters_2g_huawei
        UNION ALL SELECT 2, 'nsn', * FROM counters_2g_nsn
    ) AS stacked(tech, vendor, node, kpi_time, volume_kbit, active_ms, own_counter)
),
merged_counters AS (
    SELECT *,
        nullif(regexp_extract(node, '[A-Z][0-9]{4}'), '') AS site_id,
        nullif(regexp_extract(node, '[A-Z][0-9]{4}[A-Z]'), '') AS node_id
    FROM (SELECT tech, node, kpi_time, volume_kbit AS ericsson_volume_kbit,
              active_ms AS ericsson_active_ms, own_counter AS ericsson_retries
          FROM counter_rows WHERE vendor = 'ericsson')
    FULL JOIN (SELECT tech, node, kpi_time, volume_kbit AS huawei_volume_kbit,
                   active_ms AS huawei_active_ms, own_counter AS huawei_peak_users
               FROM counter_rows WHERE vendor = 'huawei') USING (tech, node, kpi_time)
    FULL JOIN (SELECT tech, node, kpi_time, volume_kbit AS nsn_volume_kbit,
                   active_ms AS nsn_active_ms, own_counter AS nsn_drops
               FROM counter_rows WHERE vendor = 'nsn') USING (tech, node, kpi_time)
)
