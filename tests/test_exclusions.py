"""Test the exclusion rules and supported input formats of the three lookup tables."""

import pytest

from mastwatch import InputError, Settings
from mastwatch.config import DEFAULTS
from mastwatch.operators.findings import find_findings
from mastwatch.operators.scope import site_scope
from mastwatch.operators.sync import sync_cells
from mastwatch.sources.lookups import (
    HOUR_COLUMNS,
    load_deactivated,
    load_lookups,
    load_register,
    load_unsync,
)
from mastwatch.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    DEAD,
    NO_THROUGHPUT,
    day,
    deactivated_row,
    make_df,
    kpi_row,
    make_lookups,
    register_row,
    unsync_row,
)
from tests.comparison import collect_sorted_rows

REGISTERED = [register_row("T0001")]


def collect_findings(spark, row=None, settings=DEFAULTS, **lookup_rows) -> list[tuple]:
    kpi = make_df(spark, "kpi_hourly", [row or kpi_row("T0001X", 5, NO_THROUGHPUT)])
    return collect_sorted_rows(
        find_findings(kpi, make_lookups(spark, **lookup_rows), settings),
        "tech",
        "unsync_flag",
    )


@pytest.mark.parametrize(
    ("date_text", "findings"), [("2099-01-01", 1), ("pending", 1), ("", 1), (None, 0)]
)
def test_any_non_null_acceptance_date_puts_site_in_scope(spark, date_text, findings):
    register = [register_row("T0001", soac_date_2g=date_text)]
    assert len(collect_findings(spark, register=register)) == findings


def test_register_join_requires_exact_site_id_and_run_day(spark):
    register = [
        register_row("T0001 "),
        register_row("T0001X"),
        register_row("T0001", day(1)),
    ]
    assert collect_findings(spark, register=register) == []


def test_duplicate_register_rows_produce_duplicate_findings(spark):
    assert len(collect_findings(spark, register=REGISTERED * 2)) == 2


def test_deactivation_excludes_only_2g_findings(spark):
    row = kpi_row("T0001X", 5, DEAD, DEAD)
    deactivated = [deactivated_row("BSC1/T0001A")] * 2
    assert collect_findings(
        spark, row, register=REGISTERED, deactivated=deactivated
    ) == [(3, None)]


@pytest.mark.parametrize(
    ("flags", "left"),
    [((1, 1), []), ((1, 0), [0]), ((0, 0), [0, 0]), ((None, 2), [None, 2])],
)
def test_emits_one_finding_per_unflagged_sync_cell(spark, flags, left):
    unsync = [
        unsync_row(name, {5: flag}) for name, flag in zip(("T0001A", "T0001B"), flags)
    ]
    assert [
        flag for _, flag in collect_findings(spark, register=REGISTERED, unsync=unsync)
    ] == left


@pytest.mark.parametrize("hour", [5.5, 5 - 24, None])
def test_unsync_flag_is_null_when_no_sheet_hour_matches(spark, hour):
    row = kpi_row("T0001X", hour, NO_THROUGHPUT, run_day=DAY)
    unsync = [unsync_row("T0001", dict.fromkeys(range(24), 1))] * 2
    assert collect_findings(spark, row, register=REGISTERED, unsync=unsync) == [
        (2, None)
    ]


def test_null_join_keys_match_only_when_enabled(spark):
    row = kpi_row("nameless", 5, NO_THROUGHPUT)
    register = [register_row(None)]
    assert collect_findings(spark, row, register=register) == []
    assert (
        len(
            collect_findings(
                spark, row, Settings(match_null_keys=True), register=register
            )
        )
        == 1
    )


def test_unsync_sheet_formats_are_equivalent(spark, awkward_dir):
    tables = Warehouse(spark, awkward_dir)
    kpi = tables.kpi
    day_lookups = tables.lookups.for_days([DAY])
    labelled_df = day_lookups.unsync.selectExpr(
        "site_id",
        *(f"string(h{hour:02d}) AS `{DAY:%Y%m%d}{hour:02d}`" for hour in range(24)),
    )
    columns = ["line_no", "tech", "rule", "unsync_flag"]
    expected = collect_sorted_rows(find_findings(kpi, day_lookups), *columns)
    for unsync_df in (labelled_df, sync_cells(day_lookups.unsync)):
        lookups = load_lookups(
            spark, day_lookups.register, day_lookups.deactivated, unsync_df, DAY
        )
        assert collect_sorted_rows(find_findings(kpi, lookups), *columns) == expected
        assert collect_sorted_rows(site_scope(lookups)) == collect_sorted_rows(
            site_scope(day_lookups)
        )


def test_register_loads_from_table_parquet_and_csv(spark, tmp_path):
    rows = [
        register_row("T0001", soac_date_u900=None),
        register_row('odd, "id"', day(1)),
    ]
    register = make_df(spark, "site_register", rows)
    register.createOrReplaceTempView("register_view")
    register.write.parquet(f"{tmp_path}/columns")
    register.write.csv(f"{tmp_path}/text", header=True, escape='"')
    for source in ("register_view", f"{tmp_path}/columns", f"{tmp_path}/text"):
        assert collect_sorted_rows(load_register(spark, source)) == collect_sorted_rows(
            load_register(spark, register)
        )


@pytest.mark.parametrize(
    ("load", "table", "absent"),
    [
        (load_register, "site_register", ["soac_date_l900"]),
        (load_register, "site_register", ["run_day"]),
        (load_deactivated, "deactivated_list", ["moentityname"]),
        (load_unsync, "unsync_matrix", ["site_id"]),
        (load_unsync, "unsync_matrix", ["h07"]),
        (load_unsync, "unsync_matrix", HOUR_COLUMNS),
    ],
)
def test_missing_column_error_includes_column_name(spark, load, table, absent):
    with pytest.raises(InputError, match=absent[0]):
        load(spark, make_df(spark, table, []).drop(*absent))
