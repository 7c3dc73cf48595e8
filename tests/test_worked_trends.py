"""Edge-case tests for the trend queries, using synthetic rows and hand-computed results."""

from tests.builders import (
    DAY,
    DEAD,
    timestamp_at,
    counter_row,
    day,
    deactivated_row,
    kpi_row,
    register_row,
    unsync_row,
)


def make_payload_series_args(payload_by_hour: dict) -> dict:
    """Build keyword arguments for the `answer` fixture from one site's 2G payload series."""
    rows = [
        kpi_row("A", hour, ("100", str(kb), "100"))
        for hour, kb in payload_by_hour.items()
    ]
    return {"where": "tech = 2", "kpi_hourly": rows}


def make_register_rows(num_sites: int, num_days: int) -> list[dict]:
    return [
        register_row(f"T{n + 1:04d}", day(d))
        for n in range(num_sites)
        for d in range(num_days)
    ]


def test_blackout_considers_only_accepted_technologies(answer):
    rows = [
        kpi_row("T0001", 0, g3=DEAD, g4=DEAD),
        kpi_row("T0001", None, DEAD, DEAD),
        kpi_row("T0001", 2, DEAD),
    ]
    register = [register_row("T0001", soac_date_2g=None)] * 2
    result = answer("outage_scope", kpi_hourly=rows, site_register=register)
    assert result == [(DAY, "T0001", 2, 3, 1, 0, 1, 0)]


def test_gaps_span_midnight_and_end_when_no_report_is_expected(answer):
    assert answer(
        "missing_report_gaps",
        kpi_hourly=[
            kpi_row("T0001X", hour) for hour in [*range(22), 23.5, *range(26, 47)]
        ],
        site_register=[register_row("T0001", day(n)) for n in (0, 1, 3)],
        unsync_matrix=[unsync_row("T0001", {21: 1, 22: 1, 23: 2})],
    ) == [
        ("T0001", timestamp_at(22), timestamp_at(25), 4, 1),
        ("T0001", timestamp_at(47), timestamp_at(47), 1, 0),
        ("T0001", timestamp_at(72), timestamp_at(95), 24, 0),
    ]


def test_unsync_episode_spans_days_and_includes_entire_last_hour(answer):
    assert answer(
        "unsync_episodes",
        kpi_hourly=[kpi_row("T0001X", hour, DEAD) for hour in (22.99, 23, 24.99, 25)],
        unsync_matrix=[
            unsync_row("T0001A", {5: 1, 6: 2, 23: 1}),
            unsync_row("T0001B", {}),
            unsync_row("T0001", {0: 1}, day(1)),
        ],
    ) == [
        ("T0001", timestamp_at(5), timestamp_at(5), 1, 0),
        ("T0001", timestamp_at(23), timestamp_at(24), 2, 2),
    ]


def test_ninety_percent_coverage_is_not_a_dip(answer):
    site_count_by_hour = {3: 9, 4: 8, 5: 0}
    rows = [
        kpi_row(f"T000{n}", hour)
        for hour in range(24)
        for n in range(site_count_by_hour.get(hour, 10))
    ]
    assert answer("coverage_dips", kpi_hourly=rows) == [
        ("T", timestamp_at(4), 8, 10),
        ("T", timestamp_at(5), 0, 10),
    ]


def test_finding_changes_require_previous_day_run(answer):
    outages = [
        ("T0001", 24),
        ("T0002", 0),
        ("T0002", 24),
        ("T0002", 25),
        ("T0003", 0),
        ("T0004", 0),
    ]
    rows = [kpi_row(site, hour, DEAD) for site, hour in [*outages, ("T0001", 72)]]
    result = answer(
        "daily_finding_changes",
        kpi_hourly=[*rows, kpi_row("T0003", 24)],
        site_register=make_register_rows(4, 4),
    )
    assert result == [
        (day(1), "T0001", 2, "all_kpis", 1, 0, "new"),
        (day(1), "T0002", 2, "all_kpis", 2, 1, "persisting"),
        (day(1), "T0003", 2, "all_kpis", 0, 1, "cleared"),
        (day(1), "T0004", 2, "all_kpis", 0, 1, "silent"),
    ]


def test_chronic_sites_require_three_of_seven_days_and_break_ties_by_name(answer):
    failure_days_by_site = {
        "T0001": (0, 1, 6),
        "T0002": (0, 1, 6),
        "T0003": (0, 0, 1, 6),
        "T0004": (0, 1, 7),
    }
    rows = [
        kpi_row(site, 24 * n, DEAD)
        for site, days in failure_days_by_site.items()
        for n in days
    ]
    assert answer(
        "chronic_sites", kpi_hourly=rows, site_register=make_register_rows(4, 8)
    ) == [
        (day(6), "T", 1, "T0003", 3, 4),
        (day(6), "T", 2, "T0001", 3, 3),
        (day(6), "T", 3, "T0002", 3, 3),
    ]


def test_rollup_counts_failing_site_once_per_level(answer):
    assert answer(
        "regional_quality_rollup",
        where="tech = 2 OR level = 0",
        kpi_hourly=[
            *(kpi_row("T0001", hour, DEAD) for hour in (0, 0.5, 24)),
            kpi_row("T0001", 1),
        ],
        site_register=make_register_rows(1, 2) * 2,
        unsync_matrix=[unsync_row("T0001", {0: 1})],
    ) == [
        (0, None, None, None, 9, 2, 1, 0.777778),
        (1, 2, None, None, 3, 2, 1, 0.333333),
        (2, 2, "T", None, 3, 2, 1, 0.333333),
        (3, 2, "T", DAY, 2, 1, 1, 0.5),
        (3, 2, "T", day(1), 1, 1, 1, 0.0),
    ]


def test_uses_latest_trusted_reading_and_ignores_later_untrusted_ones(answer):
    rows = [
        kpi_row("T0001", 0, ("999", "999", "99")),
        kpi_row("T0001", 0, ("100", "30", "100"), delivered_at=timestamp_at(2)),
        kpi_row("T0001", 0, ("999", "999", "100.5"), delivered_at=timestamp_at(3)),
        kpi_row(
            "T0001",
            0,
            ("999", "999", "99"),
            delivered_at=timestamp_at(30),
            run_day=day(1),
        ),
        kpi_row("T0001", 1, ("200", "10", "50")),
    ]
    tables = {"kpi_hourly": rows, "site_register": make_register_rows(1, 1)}
    result = answer("trusted_network_kpis", where="tech = 2", **tables)
    assert result == [(DAY, "T", 2, 2, 40.0, 125.0, 75.0)]


def test_busy_hour_tie_resolves_to_earliest_hour(answer):
    result = answer(
        "busy_hour_quality",
        **make_payload_series_args({1: 20, 2: 40, 3: 40, 3.5: 99, 24: 0}),
    )
    assert result == [("A", 2, DAY, timestamp_at(2), 100.0, 40.0, 100.0, 0.4, False)]


def test_frozen_payload_run_spans_midnight_but_not_gaps(answer):
    series = {1: 0, 2: 0, 3: 0, 5: 7, 6: 7, 8: 7, 23: "1,200", 24: "1200.00", 25: 1200}
    result = answer("frozen_payload_runs", **make_payload_series_args(series))
    assert result == [("A", 2, timestamp_at(23), timestamp_at(25), 3, 1200.0)]


def test_interpolates_six_hour_gaps_but_not_seven_hour_gaps(answer):
    result = answer(
        "payload_gap_fill", **make_payload_series_args({20: 0, 22: "NA", 27: 70, 35: 1})
    )
    assert result == [
        ("A", 2, timestamp_at(20 + n), 10.0 * n, 6, n == 2) for n in range(1, 7)
    ]


def test_anomaly_must_exceed_six_median_absolute_deviations(answer):
    series = {24 * n: kb for n, kb in enumerate([93, 99, 99, 100, 101, 101, 106])}
    insufficient_samples = {1: 1, 25: 2, 49: 1000}
    result = answer(
        "payload_anomalies", **make_payload_series_args(series | insufficient_samples)
    )
    assert result == [("A", 2, timestamp_at(0), 93.0, 100.0, 1.0, -7.0)]


def test_clipping_removes_smaller_outlier_in_second_pass(answer):
    series = dict(enumerate([9, 11] * 10 + [100, 100_000, 0]))
    assert answer("clipped_payload_baseline", **make_payload_series_args(series)) == [
        ("A", 2, 20, 2, 10.0, 1.0, 2)
    ]


def test_hour_factors_are_robust_to_single_outlier(answer):
    kbps_by_site = {"A": (50, 100, 200), "B": (500, 1000, 2000), "C": (5, 10, 9999)}
    rows = [
        kpi_row(s, h, (str(kbps_by_site[s][h]), "1", "1"))
        for s in kbps_by_site
        for h in range(3)
    ]
    result = answer("network_hour_factors", where="tech = 2", kpi_hourly=rows)
    assert result == [
        (2, timestamp_at(0), 3, 0.5),
        (2, timestamp_at(1), 3, 1.0),
        (2, timestamp_at(2), 3, 2.0),
    ]


def test_availability_covers_all_expected_hours_and_weeks_start_on_monday(answer):
    readings = [(0, "100"), (1, "40"), (1, "80"), (1, "101"), (3, "0"), (4.5, "100")]
    rows = [
        kpi_row("T0001X", hour, ("100", "100", percent)) for hour, percent in readings
    ]
    assert answer(
        "weekly_site_availability",
        where="tech = 2",
        kpi_hourly=[
            *rows,
            kpi_row("T0001Y", 2, DEAD, run_day=day(2)),
            kpi_row("T0001X", 3, DEAD),
        ],
        site_register=make_register_rows(1, 3) * 2,
        deactivated_list=[deactivated_row("T0001", day(1))],
        unsync_matrix=[unsync_row("T0001", dict.fromkeys([0, 21, 22, 23], 1))],
    ) == [
        ("T0001", 2, day(-5), 24, 4, 1, 1, 18, 40.0, 4.0, 94.0),
        ("T0001", 2, day(2), 24, 0, 0, 0, 24, None, 0.0, 100.0),
    ]


def test_imputation_scales_first_vendor_counters_by_median_ratio(answer):
    huawei_rows = [
        counter_row("counters_2g_huawei", "T0001A", h, 1000 * (1 + h // 2))
        for h in range(3)
    ]
    kpi_values = [
        ("50", "100", "9"),
        ("150", "300", "9"),
        ("0", None, "9"),
        ("0", None, "9"),
    ]
    assert answer(
        "mended_site_hours",
        where="tech = 2 AND hour(kpi_time) > 0",
        kpi_hourly=[kpi_row("T0001X", hour, g2) for hour, g2 in enumerate(kpi_values)],
        counters_2g_huawei=[*huawei_rows, huawei_rows[2]],
        counters_2g_nsn=[counter_row("counters_2g_nsn", "T0001A", 2, 777)],
    ) == [
        ("T0001X", 2, timestamp_at(1), 150.0, 300.0, 9.0, "reported", "reported"),
        ("T0001X", 2, timestamp_at(2), 200.0, 400.0, 9.0, "counters", "counters"),
        ("T0001X", 2, timestamp_at(3), 0.0, None, 9.0, "reported", "absent"),
    ]
