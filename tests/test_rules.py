"""Tests for the four data quality rules and their settings, using hand-computed results."""

from collections import defaultdict
from itertools import product

import pytest

from mastwatch import InputError, Kpi, Settings, Technology
from mastwatch.config import MEASURES, RULES
from mastwatch.operators.findings import find_findings
from mastwatch.operators.readings import union_exports
from mastwatch.operators.rules import check_readings, find_failures, screen_readings
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.warehouse import Warehouse
from tests.builders import DEAD, make_df, kpi_row
from tests.comparison import collect_sorted_rows

OFF = [None, "N/A", "0", "-5"]
DEAD_BAND = ["0.01", "40.959999999999994", "40.96"]
ABOVE_DEAD_BAND = ["40.96000000000001", "1,200", "inf"]
POSITIVE = ["0.5", "99"]
UNPARSEABLE = ["err"]

# Columns: throughput, payload, failed rules if availability is POSITIVE/UNPARSEABLE, and if OFF.
TRUTH_TABLE = [
    (OFF, POSITIVE, {"throughput"}, {"throughput", "availability"}),
    (OFF, OFF, set(), {"all_kpis"}),
    (OFF, UNPARSEABLE, set(), set()),
    (DEAD_BAND, POSITIVE, set(), {"availability"}),
    (DEAD_BAND, OFF, set(), {"all_kpis"}),
    (ABOVE_DEAD_BAND, POSITIVE, set(), {"availability"}),
    (ABOVE_DEAD_BAND, OFF, {"payload"}, {"payload", "availability"}),
    (ABOVE_DEAD_BAND, UNPARSEABLE, set(), {"availability"}),
    (UNPARSEABLE, POSITIVE, set(), {"availability"}),
    (UNPARSEABLE, OFF, set(), set()),
]


@pytest.mark.parametrize("tech", [2, 3, 4])
def test_rules_match_truth_table(spark, tech):
    expected = {}
    for throughputs, payloads, rules_if_available, rules_if_off in TRUTH_TABLE:
        expected |= dict.fromkeys(
            product(throughputs, payloads, POSITIVE + UNPARSEABLE), rules_if_available
        )
        expected |= dict.fromkeys(product(throughputs, payloads, OFF), rules_if_off)
    rows = [kpi_row(repr(reading), 0, **{f"g{tech}": reading}) for reading in expected]

    failed_rules = defaultdict(set)
    for failure in find_failures(make_df(spark, "kpi_hourly", rows)).collect():
        assert failure.tech == tech
        failed_rules[failure.site].add(failure.rule)
    assert {reading: failed_rules[repr(reading)] for reading in expected} == expected


def test_screening_matches_full_parsing(spark, awkward_dir):
    kpi_df = Warehouse(spark, awkward_dir).kpi
    columns = ["line_no", "tech", *(f"fails_{rule}" for rule in RULES)]
    assert collect_sorted_rows(
        screen_readings(kpi_df), *columns
    ) == collect_sorted_rows(check_readings(kpi_df), *columns)


def test_only_4g_throughput_marks_row_as_malformed(spark):
    rows = [
        kpi_row("mangled", 0, DEAD, g4=("-,123", "1", "1")),
        kpi_row("null", 0, g4=(None, "1", "1")),
        kpi_row("elsewhere", 0, g2=("-,123", "1", "1")),
    ]
    failures_df = find_failures(make_df(spark, "kpi_hourly", rows))
    assert collect_sorted_rows(failures_df, "site", "throughput") == [
        ("elsewhere", -123),
        ("null", None),
    ]


def test_rule_settings_are_applied(spark):
    rows = [kpi_row("idle", 0, ("0", "0", "100")), kpi_row("dead", 0, DEAD, g4=DEAD)]
    settings = Settings(
        availability_shows_traffic=True, skipped_rules=[(4, "all_kpis")]
    )
    failures_df = find_failures(make_df(spark, "kpi_hourly", rows), settings)
    assert collect_sorted_rows(failures_df, "site", "tech", "rule") == [
        ("dead", 2, "all_kpis"),
        ("idle", 2, "throughput"),
    ]


def test_supports_custom_technology_with_numeric_columns(spark):
    five_g = Technology(
        5, Kpi("NR T", "t"), Kpi("NR P", "p"), Kpi("NR A", "a"), ("n78",)
    )
    settings = Settings(
        technologies=[five_g], deactivation_techs=[], malformed_column="t"
    )
    kpi_df = spark.sql(
        "SELECT DATE '2024-03-09' run_day, TIMESTAMP_NTZ '2024-03-09' kpi_time, 'T0001' site,"
        " double('NaN') t, 7 p, 99.5 a"
    )
    register_df = spark.sql(
        "SELECT DATE '2024-03-09' run_day, 'T0001' site_id, current_date n78"
    )
    findings_df = find_findings(kpi_df, Lookups(register_df), settings)
    assert collect_sorted_rows(findings_df, "tech", "rule", *MEASURES) == [
        (5, "throughput", None, 7, 99.5)
    ]


def test_exports_are_unioned_by_canonical_column_name(spark):
    first_df = spark.sql(
        "SELECT 'a' SITE, '1' `3G Cell_Avail_Sys_IR(%)`, 'x' Integrity"
    )
    second_df = spark.sql("SELECT '2' cell_avail_sys_ir_3g, 'b' site")
    union_df = union_exports([first_df, second_df, second_df])
    assert union_df.columns == ["site", "cell_avail_sys_ir_3g", "Integrity"]
    assert collect_sorted_rows(union_df) == [
        ("a", "1", "x"),
        ("b", "2", None),
        ("b", "2", None),
    ]


def test_missing_kpi_column_is_named_in_error(spark):
    with pytest.raises(InputError, match="tch_availability_ir_2g"):
        find_failures(make_df(spark, "kpi_hourly", []).drop("tch_availability_ir_2g"))


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"skipped_rules": [[4, "latency"]]}, "unknown rule"),
        ({"skipped_rules": [[5, "payload"]]}, "unknown technology"),
        ({"deactivation_techs": [1]}, "unknown technology"),
        ({"idle_kbps": -1}, "idle_kbps"),
        ({"malformed_column": "remark"}, "not in the catalogue"),
        ({"technologies": []}, "each technology once"),
        ({"threshold": 3}, "unknown settings: threshold"),
    ],
)
def test_invalid_settings_are_rejected(values, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_mapping(values)
