"""Tests for audits and trends on small synthetic datasets that can be verified by hand."""

import pytest

from mastwatch.audits import exclusions, feed, lists, vendors
from mastwatch.config import COUNTER_FEEDS
from mastwatch.trends.drift import distribution_drift
from mastwatch.trends.outages import coverage_of_register, find_outages
from tests.builders import (
    DEAD,
    HEALTHY,
    NO_THROUGHPUT,
    timestamp_at,
    counter_row,
    day,
    make_df,
    kpi_row,
    make_lookups,
    register_row,
    unsync_row,
)
from tests.comparison import collect_sorted_rows


def make_kpi_df(spark, *rows):
    return make_df(spark, "kpi_hourly", list(rows))


def make_counter_dfs(spark, **rows_by_vendor: list[tuple]) -> dict:
    feeds = (
        feed
        for feed in COUNTER_FEEDS
        if feed.tech == 2 and feed.vendor in rows_by_vendor
    )
    return {
        f: make_df(
            spark,
            f.table,
            [counter_row(f.table, *row) for row in rows_by_vendor[f.vendor]],
        )
        for f in feeds
    }


def test_late_and_off_hour_rows_are_reported_as_missed_exclusions(spark):
    kpi_df = make_kpi_df(
        spark,
        kpi_row("T0001X", 5, DEAD),
        kpi_row("T0001X", 5.5, DEAD),
        kpi_row("T0001X", 5, DEAD, run_day=day(1)),
        kpi_row("T0001X", 6, DEAD, run_day=day(1)),
    )
    register_rows = [register_row("T0001", day(offset)) for offset in (0, 1)]
    unsync_rows = [unsync_row("T0001A", {5: 1, 6: 1}), unsync_row("T0001B", {5: 1})]
    missed_df = exclusions.find_missed_exclusions(
        kpi_df, make_lookups(spark, register_rows, unsync=unsync_rows)
    )
    expected = [(timestamp_at(5), "other_folder"), (timestamp_at(5.5), "off_the_hour")]
    assert collect_sorted_rows(missed_df, "kpi_time", "reason") == expected


def test_correction_outcome_depends_only_on_first_and_last_delivery(spark):
    deliveries = {
        "cured": [DEAD, NO_THROUGHPUT, HEALTHY],
        "broken": [HEALTHY, DEAD],
        "changed": [DEAD, NO_THROUGHPUT],
        "back as it was": [DEAD, HEALTHY, DEAD],
    }
    rows = [
        kpi_row(site, 0, reading, delivered_at=timestamp_at(delay))
        for site, readings in deliveries.items()
        for delay, reading in reversed(list(enumerate(readings)))
    ]
    actual = collect_sorted_rows(
        feed.find_changed_rule_results(make_kpi_df(spark, *rows)),
        "site",
        "tech",
        "outcome",
    )
    assert actual == [
        (outcome, 2, outcome) for outcome in ("broken", "changed", "cured")
    ]


def test_mistyped_names_match_only_accepted_sites(spark):
    names = ["t0001x", "T٠٠٠١", "T0001X", "t0002x", "no id", None]
    kpi_df = make_kpi_df(spark, *(kpi_row(name, 0, DEAD) for name in names))
    mistyped_df = lists.find_mistyped_names(
        kpi_df, make_lookups(spark, [register_row("T0001")]).register
    )
    assert collect_sorted_rows(mistyped_df.drop("run_day")) == [
        ("T٠٠٠١", "T0001", 3, 1),
        ("t0001x", "T0001", 3, 1),
    ]


def test_acceptance_is_verified_by_any_date_on_or_before_run_day(spark):
    rows = [
        register_row("due today", soac_date_2g=str(day(0))),
        register_row("due tomorrow", soac_date_2g=str(day(1))),
        register_row("pending", soac_date_2g="pending", soac_date_u900="pending"),
    ]
    unverified_df = lists.find_unverified_acceptances(
        make_lookups(spark, rows).register
    ).drop("run_day")
    assert collect_sorted_rows(unverified_df) == [
        ("due tomorrow", 2, day(1), 0),
        ("pending", 2, None, 1),
    ]


def test_counter_profile_distinguishes_duplicates_from_conflicts(spark):
    rows = [
        ("T0001A", 0, 5),
        ("T0001A", 0, 5),
        ("T0001A", 1, 5),
        ("T0001A", 1, -6),
        ("?", 2, None),
    ]
    profile_df = vendors.profile_counters(make_counter_dfs(spark, nsn=rows))
    assert collect_sorted_rows(profile_df) == [(2, "nsn", day(0), 5, 1, 1, 1, 2, 1)]


def test_readings_are_attributed_hourly_across_vendor_swap(spark):
    counter_dfs = make_counter_dfs(
        spark,
        nsn=[("T0001A", hour) for hour in (3, 4, 30, 31, 32)],
        huawei=[("T0001B", hour) for hour in (31, 40)],
    )
    kpi_df = make_kpi_df(spark, *(kpi_row("T0001X", hour) for hour in range(72)))
    register_df = make_lookups(
        spark, [register_row("T0001", day(n)) for n in range(3)]
    ).register
    rates_df = vendors.compute_failure_rates_by_vendor(kpi_df, register_df, counter_dfs)
    assert collect_sorted_rows(rates_df, "run_day", "vendor", "readings") == [
        (day(0), "nsn", 21),
        (day(0), "unknown", 3),
        (day(1), "huawei", 9),
        (day(1), "nsn", 15),
        (day(2), "huawei", 24),
    ]


def test_outage_spans_midnight_and_ends_before_traffic_resumes(spark):
    idle = ("0", "0", "100")
    readings = {
        22: HEALTHY,
        23: DEAD,
        24: DEAD,
        25: idle,
        48: HEALTHY,
        49: HEALTHY,
        50: DEAD,
    }
    rows = [
        kpi_row("T0001X", hour, reading, g3=DEAD) for hour, reading in readings.items()
    ]
    outages_df = find_outages(
        make_kpi_df(spark, *rows, kpi_row("T0001X", 22, DEAD, DEAD))
    ).drop("site")
    assert collect_sorted_rows(outages_df) == [
        (2, timestamp_at(23), timestamp_at(24), 2, timestamp_at(48)),
        (2, timestamp_at(50), timestamp_at(50), 1, None),
    ]


def test_register_coverage_includes_hours_without_rows(spark):
    register_rows = [
        register_row("T0001"),
        register_row("T0001"),
        register_row("T0002"),
    ]
    lookups = make_lookups(spark, register_rows, unsync=[unsync_row("T0002A", {0: 1})])
    kpi_df = make_kpi_df(
        spark, kpi_row("T0001X", 0), kpi_row("T0001Y", 0), kpi_row("T0009X", 0)
    )
    first_row, *other_rows = collect_sorted_rows(
        coverage_of_register(kpi_df, lookups.register, lookups.unsync)
    )
    assert first_row == (timestamp_at(0), 2, 1, 1, 0.5)
    assert other_rows == [(timestamp_at(hour), 2, 0, 0, 0) for hour in range(1, 24)]


def test_unit_change_causes_drift_only_in_affected_kpi(spark):
    reading_in_bytes = ("100", "102,400", "100")
    rows = [
        kpi_row("T0001X", hour, reading_in_bytes if hour >= 42 else HEALTHY)
        for hour in range(48)
    ]
    drift_df = distribution_drift(make_kpi_df(spark, *rows)).filter("shifted_share > 0")
    assert collect_sorted_rows(drift_df) == [
        (day(1), "T", 2, "payload", 24, 24, pytest.approx(0.25))
    ]
