"""End-to-end tests for the CLI, from argument parsing to published tables."""

import csv
import json
from pathlib import Path

import pytest

from mastwatch.catalog import discover_queries
from mastwatch.cli import main
from mastwatch.sources.store import TableStore
from tests.builders import (
    DAY,
    DEAD,
    KPI_HEADER,
    timestamp_at,
    counter_row,
    day,
    export_line,
    kpi_row,
    register_row,
    write_file,
    write_warehouse,
    write_worked_example,
)
from tests.comparison import collect_sorted_rows


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_report_from_sheets_saved_as_csv(spark, landing, store, tmp_path, capsys):
    register, deactivated, unsync = write_worked_example(landing, tmp_path)
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"coverage_threshold": 3, "skipped_rules": [[2, "payload"]]})
    )
    lookup_args = [
        "--register",
        register,
        "--deactivated",
        deactivated,
        "--unsync",
        unsync,
    ]
    path_args = ["--landing", landing, "--output", store.path]

    assert (
        run(
            "report",
            *path_args,
            *lookup_args,
            "--days",
            DAY,
            "--settings",
            settings_path,
        )
        == 0
    )
    assert "Rows with 2g payload issue" in capsys.readouterr().out
    results = [
        result
        for _, result in collect_sorted_rows(
            store.read("summary"), "position", "result"
        )
    ]
    assert results[:7] == [9, 1, 1, 0, 1, 1, 1]

    assert (
        run("read", "findings", "--output", store.path, "--csv", tmp_path / "csv") == 0
    )
    assert spark.read.csv(str(tmp_path / "csv"), header=True).count() == 3


def test_ingest_and_watch_load_the_same_rows(spark, landing, tmp_path):
    write_worked_example(landing, tmp_path)
    assert (
        run("ingest", "kpi", "--landing", landing, "--output", tmp_path / "batch") == 0
    )
    assert run("watch", "--landing", landing, "--output", tmp_path / "live") == 0
    batch_df, streamed_df = (
        TableStore(spark, tmp_path / name).read("kpi") for name in ("batch", "live")
    )
    assert batch_df.count() == 9 and collect_sorted_rows(
        batch_df
    ) == collect_sorted_rows(streamed_df)


def test_sheets_and_diagnose_use_published_report(spark, landing, store, tmp_path):
    register, *_ = write_worked_example(landing, tmp_path)
    common_args = ["--output", store.path, "--days", DAY]
    assert (
        run("report", "--landing", landing, "--register", register, *common_args) == 0
    )

    assert run("sheets", *common_args) == 0
    sheet_path = Path(store.path, "sheets", str(DAY), "06 All 2g KPIs issues.csv")
    assert [
        row["Integrity"] for row in csv.DictReader(sheet_path.open(newline=""))
    ] == ["", "100%"]

    counter_rows = [counter_row("counters_2g_nsn", "T0002A", 0, volume=77)]
    warehouse_dir = write_warehouse(tmp_path / "tables", counters_2g_nsn=counter_rows)
    assert run("diagnose", 2, "--warehouse", warehouse_dir, *common_args) == 0
    diagnosis_df = store.read("throughput_diagnosis_2g")
    assert collect_sorted_rows(diagnosis_df, "site", "nsn_volume_kbit") == [
        ("T0002X", 77)
    ]


def test_ingested_tables_can_be_used_as_warehouse(spark, landing, store, tmp_path):
    register, deactivated, unsync = write_worked_example(landing, tmp_path)
    write_file(landing, "unsync/sheet.csv", Path(unsync).read_text().splitlines())
    counter_lines = [
        "banner",
        "Time,NSN_BTS,VOLUME_KBIT,L.Drops",
        f"{timestamp_at(0)},T0002A,77,3",
    ]
    write_file(landing, "counters/nsn.csv", counter_lines)

    output_args = ["--output", tmp_path / "loaded"]
    for feed_type in ("kpi", "counters", "unsync"):
        assert run("ingest", feed_type, "--landing", landing, *output_args) == 0
    assert (
        run(
            "lists",
            DAY,
            "--register",
            register,
            "--deactivated",
            deactivated,
            *output_args,
        )
        == 0
    )

    path_args = ["--warehouse", tmp_path / "loaded", "--output", store.path]
    assert run("backfill", *path_args) == run("diagnose", 2, *path_args) == 0
    assert store.read("findings").count() == 4
    diagnosis_df = store.read("throughput_diagnosis_2g")
    assert collect_sorted_rows(
        diagnosis_df, "site", "nsn_volume_kbit", "`nsn_l.drops`"
    ) == [("T0002X", 77, 3)]
    assert run("update", "current_kpis", *path_args, "--days", DAY) == 0
    assert store.read("current_kpis").filter("delivered_at IS NOT NULL").count() == 9

    write_file(landing, "late.csv", ["banner", KPI_HEADER, export_line("T0001X", 2)])
    for _ in range(2):
        assert run("rerun", DAY, "--landing", landing, *path_args) == 0
        assert collect_sorted_rows(store.read("summary"), "position", "result")[0] == (
            1,
            10,
        )
        assert store.read("findings").count() == 4


def test_stream_resumes_after_table_compaction(spark, landing, store):
    def write_exports_and_watch(*hours):
        for hour in hours:
            write_file(
                landing,
                f"{hour}.csv",
                ["banner", KPI_HEADER, export_line("T0001X", hour)],
            )
        return run(
            "watch",
            "--landing",
            landing,
            "--output",
            store.path,
            "--files-per-batch",
            1,
        )

    assert write_exports_and_watch(0, 1) == 0
    assert run("compact", "kpi", "--output", store.path) == 0
    assert len(store.read("kpi").inputFiles()) == 1
    assert write_exports_and_watch(2) == 0
    assert collect_sorted_rows(store.read("kpi"), "run_day", "kpi_time") == [
        (DAY, timestamp_at(h)) for h in range(3)
    ]


@pytest.mark.parametrize(
    ("table", "sizes"),
    [
        ("current_kpis", [1, 2]),
        ("register_history", [3, 3]),
        ("site_scope", [1, 2]),
        ("failure_sketches", [12, 24]),
    ],
)
def test_incremental_tables_update_one_day_at_a_time(
    spark, store, tmp_path, table, sizes
):
    warehouse_dir = write_warehouse(
        tmp_path / "tables",
        kpi_hourly=[kpi_row("T0001X", hour, DEAD) for hour in (0, 24)],
        site_register=[register_row("T0001", day(offset)) for offset in (0, 1)],
    )
    path_args = ["--warehouse", warehouse_dir, "--output", store.path]
    for offset, expected_count in enumerate(sizes):
        assert run("update", table, *path_args, "--days", day(offset)) == 0
        assert store.read(table).count() == expected_count


def test_trained_model_is_reused_for_later_days(spark, awkward_dir, store):
    path_args = ["--warehouse", awkward_dir, "--output", store.path]
    assert run("predict", "issue_risk", day(2), *path_args) == 1
    assert run("train", "issue_risk", day(2), *path_args) == 0
    for offset in (2, 5):
        assert run("predict", "issue_risk", day(offset), *path_args) == 0
    assert store.snapshot().partitions("issue_risk_predictions") == [
        str(day(2)),
        str(day(5)),
    ]


def test_forecast_and_export(spark, store, tmp_path, capsys):
    warehouse_dir = write_warehouse(
        tmp_path / "tables", kpi_hourly=[kpi_row("T0001X", 0)]
    )
    path_args = ["--warehouse", warehouse_dir, "--output", store.path]
    assert run("export", *path_args) == 0
    assert spark.read.csv(capsys.readouterr().out.strip(), header=True).count() == 1
    assert run("forecast", day(1), *path_args) == 0
    assert (
        collect_sorted_rows(store.read("payload_forecast"), "forecast_kb")
        == [(pytest.approx(100),)] * 72
    )


def test_backfill_then_rerun(spark, landing, store, tmp_path):
    tables = {
        "kpi_hourly": [kpi_row("T0001X", 0, DEAD)],
        "site_register": [register_row("T0001")],
    }
    path_args = [
        "--warehouse",
        write_warehouse(tmp_path / "tables", **tables),
        "--output",
        store.path,
    ]
    write_file(
        landing, "late.csv", ["banner", KPI_HEADER, export_line("T0001X", 1, DEAD)]
    )
    assert run("rerun", DAY, "--landing", landing, *path_args) == 1
    assert run("backfill", *path_args) == 0
    assert run("rerun", DAY, "--landing", landing, *path_args) == 0
    assert collect_sorted_rows(store.read("findings"), "kpi_time") == [
        (timestamp_at(0),),
        (timestamp_at(1),),
    ]


@pytest.mark.parametrize(
    ("command", "name", "table"),
    [("stream", "outage-alerts", "alerts"), ("query", "total_rows", "total_rows")],
)
def test_streams_and_queries_publish_output_tables(
    spark, awkward_dir, store, command, name, table
):
    assert run(command, name, "--warehouse", awkward_dir, "--output", store.path) == 0
    assert store.read(table).count() > 0


def test_missing_input_prints_error_and_exits_nonzero(
    spark, landing, awkward_dir, store, capsys
):
    register = Path(awkward_dir, "site_register.parquet")
    assert (
        run(
            "report",
            "--landing",
            landing,
            "--register",
            register,
            "--output",
            store.path,
        )
        == 1
    )
    assert capsys.readouterr().err.startswith("mastwatch: there is no KPI export")


def test_every_query_is_listed_with_its_docstring(capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }
