"""Edge-case tests for the audit queries, using synthetic rows and hand-computed results."""

from tests.builders import (
    DAY,
    DEAD,
    KPI_HEADER,
    NO_THROUGHPUT,
    timestamp_at,
    counter_row,
    day,
    deactivated_row,
    file_lines,
    kpi_row,
    register_row,
    unsync_row,
)

# T0001 is registered twice and has two deactivated entities; T0002 is in scope; T0003 is not.
DEACTIVATION = {
    "kpi_hourly": [
        kpi_row("T0001X", 0, DEAD, DEAD),
        kpi_row("T0002X", 0, DEAD),
        kpi_row("T0002X", 1, DEAD),
        kpi_row("T0003X", 0, DEAD),
    ],
    "site_register": [
        register_row("T0001"),
        register_row("T0001"),
        register_row("T0002"),
    ],
    "deactivated_list": [
        *map(deactivated_row, ["BSC/T0001A", "BSC/T0001B", "T0003", "no id"]),
        deactivated_row("T0002", day(1)),
    ],
    "unsync_matrix": [unsync_row("T0001", {0: 1}), unsync_row("T0002", {1: 1})],
}


def test_deactivated_findings_fan_out_by_register_rows_and_entities(answer):
    result = answer(
        "deactivated_findings", "rule", "site", "moentityname", **DEACTIVATION
    )
    assert result == [("all_kpis", "T0001X", f"BSC/T0001{suffix}") for suffix in "AABB"]


def test_deactivation_counts(answer):
    assert answer("deactivation_counts", **DEACTIVATION) == [
        (DAY, "all_kpis", 6, 4, 2),
        (DAY, "availability", 0, 0, 0),
        (DAY, "payload", 0, 0, 0),
        (DAY, "site_summary", 5, 4, 1),
        (DAY, "throughput", 0, 0, 0),
    ]


def test_exclusion_funnel_count_can_increase_between_stages(answer):
    result = answer("exclusion_funnel", **DEACTIVATION)
    assert len(result) == 12
    assert [row[1:] for row in result if any(row[3:])] == [
        (2, "all_kpis", 4, 4, 2, 1),
        (3, "all_kpis", 1, 2, 2, 0),
    ]


def test_exclusion_uses_first_reason_and_out_of_sync_requires_all_cells_flagged(answer):
    assert answer(
        "excused_failures",
        "site",
        "reason",
        kpi_hourly=[
            kpi_row(site, 0, DEAD)
            for site in ["t0000", *(f"T000{n}" for n in range(5))]
        ],
        site_register=[
            register_row("T0001", soac_date_2g=None),
            *map(register_row, ["T0002", "T0003", "T0004"]),
        ],
        deactivated_list=[deactivated_row(f"T000{n}") for n in range(3)],
        unsync_matrix=[
            *(unsync_row(f"T000{n}", {0: 1}) for n in range(5)),
            unsync_row("T0004B", {0: 2}),
        ],
    ) == [
        ("T0000", "unregistered"),
        ("T0001", "not_accepted"),
        ("T0002", "deactivated"),
        ("T0003", "out_of_sync"),
        ("t0000", "no_site_id"),
    ]


def test_kpi_states_at_dead_band_boundary(answer):
    kpi_values = [
        ("40.96", "0", None),
        ("40.97", "-1", "N/A"),
        ("?", "0", "0"),
        ("?", "-0", "0"),
    ]
    rows = [kpi_row(None, None, g2) for g2 in kpi_values]
    assert answer("kpi_state_matrix", where="tech = 2", kpi_hourly=rows) == [
        (2, "dead_band", "not_positive", "missing", 1, "all_kpis"),
        (2, "junk", "not_positive", "not_positive", 2, ""),
        (2, "positive", "not_positive", "missing", 1, "availability,payload"),
    ]


def test_dead_band_threshold_is_inclusive(answer):
    assert answer(
        "dead_band_sensitivity",
        "setting",
        "failures",
        "change",
        where="tech = 2 AND rule = 'all_kpis'",
        kpi_hourly=[
            kpi_row("T0001X", 0, (kbps, "0", "0")) for kbps in ("8", "40.96", "128.01")
        ],
        site_register=[register_row("T0001")] * 2,
    ) == [(1, 0, -2), (2, 1, -1), (3, 2, 0), (4, 2, 0), (5, 3, 1)]


def test_includes_pattern_with_exactly_five_percent_support(answer):
    rows = [kpi_row(f"T{n:04d}", 0, DEAD) for n in range(40)]
    rows += [kpi_row(f"T{n:04d}", 1, g3=NO_THROUGHPUT) for n in (0, 1)]
    rows += [kpi_row("T0000", 2, g4=DEAD)] * 3
    register = [register_row(f"T{n:04d}") for n in range(40)]
    assert answer("failure_patterns", kpi_hourly=rows, site_register=register) == [
        ("2:all_kpis", 1, 40, 1.0, 1.0),
        ("2:all_kpis,3:throughput", 2, 2, 0.05, 1.0),
        ("3:throughput", 1, 2, 0.05, 1.0),
    ]


def test_lookup_audit(answer):
    assert answer(
        "lookup_audit",
        site_register=list(map(register_row, ["T0001", "T0001", "T0002 ", None, None])),
        deactivated_list=list(map(deactivated_row, ["T001", "T0001A", "T0001B"])),
        unsync_matrix=[
            unsync_row("K0412A", {0: 1, 1: 2}),
            unsync_row("K0412B", {0: 1, 1: 2}) | {"daily_summation": 3},
        ],
    ) == [
        ("deactivated_list", DAY, "bad_id", "T001", 1),
        ("site_register", DAY, "bad_id", None, 2),
        ("site_register", DAY, "bad_id", "T0002 ", 1),
        ("site_register", DAY, "repeated_id", "T0001", 2),
        ("unsync_matrix", DAY, "repeated_id", "K0412", 2),
        ("unsync_matrix", DAY, "wrong_total", "K0412B", 1),
    ]


def test_site_with_only_malformed_rows_is_reported_as_silent(answer):
    rows = [
        kpi_row("T0001Y", 0),
        kpi_row("T0001X", 0),
        kpi_row("T0002", 0, g4=("-,1", "1", "1")),
    ]
    register = [
        register_row("T0002"),
        *({"site_id": f"T000{n}", "run_day": DAY} for n in (2, 3)),
    ]
    assert answer(
        "register_reconciliation", kpi_hourly=rows, site_register=register
    ) == [
        (DAY, "T0001", "unregistered", 2, 0, "T0001X"),
        (DAY, "T0002", "silent", 0, 2, None),
    ]


def test_traffic_is_out_of_scope_only_before_acceptance_date(answer):
    acceptance_dates = {
        "T0002": str(day(1)),
        "T0003": str(day(1)),
        "T0004": str(DAY),
        "T0005": "10/03/2024",
    }
    assert answer(
        "traffic_out_of_scope",
        where="tech = 2",
        kpi_hourly=[kpi_row(f"T000{n}", 0) for n in (1, 1, 2, 3, 4, 5)],
        site_register=[
            register_row(site, soac_date_2g=date)
            for site, date in acceptance_dates.items()
        ],
        deactivated_list=[deactivated_row("T0002")] * 2,
    ) == [
        (DAY, 2, "T0001", "not_accepted", 2, 200.0),
        (DAY, 2, "T0002", "deactivated", 1, 100.0),
        (DAY, 2, "T0003", "future_date", 1, 100.0),
    ]


def test_cell_profile_breaks_tie_between_invalid_values(answer):
    cells = [None, "NA", "x", "X", "0", "-1", "inf", "100.1", "100", ".5"]
    rows = [kpi_row("T0001", 0, ("1", "1", cell)) for cell in cells]
    result = answer(
        "kpi_cell_profile", where="tech = 2 AND kpi = 'availability'", kpi_hourly=rows
    )
    assert result == [(DAY, 2, "availability", 2, 2, 1, 3, 2, 0.5, 100.0, "X")]


def test_duplicate_detection_compares_numbers_by_value(answer):
    original_row = kpi_row("A", 0, ("1,000", None, "x"))
    redelivered_row = kpi_row("A", 0, ("1000.0", "NA", "x"), file_id=2, run_day=day(3))
    rows = [
        original_row,
        original_row,
        redelivered_row,
        kpi_row("A", 0, ("1000", None, "X")),
        *[kpi_row(None, 0)] * 2,
    ]
    assert answer("duplicate_site_hours", kpi_hourly=rows) == [
        ("A", timestamp_at(0), 4, 3, 2, 2)
    ]


def test_lateness_uses_first_delivery_of_each_report(answer):
    rows = [
        kpi_row(f"T000{n}", 0, delivered_at=timestamp_at(hours), run_day=day(days))
        for n, hours, days in [
            (1, -0.0001, 0),
            (2, 1, 0),
            (2, 50, 2),
            (3, 2, 0),
            (4, 25, 1),
        ]
    ]
    assert answer("delivery_lateness", kpi_hourly=rows) == [
        (DAY, "T", 4, 1, 3600, 90000, 90000)
    ]


def test_duplicate_file_requires_same_data_lines_in_same_order(answer):
    lines = [
        *file_lines(1, "a.csv", ["banner", KPI_HEADER, "x", "y"]),
        *file_lines(2, "b.csv", ["", "SITE,Time,Note,Note", "x", "", "y"], day(1)),
        *file_lines(3, "c.csv", ["", "Time,site", "y", "x"]),
        *file_lines(4, "d.csv", ["", KPI_HEADER]),
    ]
    assert answer("export_file_audit", export_lines=lines) == [
        (1, DAY, "a.csv", True, 0, 0, 2, None),
        (2, day(1), "b.csv", True, 9, 1, 2, 1),
        (3, DAY, "c.csv", False, None, None, 2, None),
        (4, DAY, "d.csv", True, 0, 0, 0, None),
    ]


def test_counter_reconciliation_tolerates_exactly_twenty_percent(answer):
    throughputs = ["120", "120.01", "80", "79.99", "0"]
    counters = [
        counter_row("counters_2g_nsn", "T0001A", hour, 100, 1000) for hour in range(5)
    ]
    assert answer(
        "counter_reconciliation",
        kpi_hourly=[
            kpi_row("T0001", hour, (kbps, "1", "1"))
            for hour, kbps in enumerate(throughputs)
        ],
        counters_2g_nsn=[
            *counters,
            counter_row("counters_2g_nsn", "T0001B", 0, 500, 0),
        ],
    ) == [
        ("T0001", 2, timestamp_at(1), "differs", 120.01, 100.0, 1),
        ("T0001", 2, timestamp_at(3), "differs", 79.99, 100.0, 1),
        ("T0001", 2, timestamp_at(4), "absent", 0.0, 100.0, 1),
    ]


def test_vendor_overlaps_ignore_duplicates_from_same_vendor(answer):
    hours_by_feed = {
        "4g_nsn": [0, 0, 1, 5],
        "4g_huawei": [1],
        "4g_ericsson": [5, 6],
        "2g_huawei": [0],
    }
    tables = {
        f"counters_{feed}": [
            counter_row(f"counters_{feed}", "node", hour) for hour in hours
        ]
        for feed, hours in hours_by_feed.items()
    }
    result = answer("vendor_overlaps", **tables)
    assert result == [
        (4, "node", 2, timestamp_at(1), timestamp_at(5), "ericsson,huawei,nsn")
    ]
