"""Tests for the daily report, including backfills and reruns."""

import pyarrow.parquet as pq
import pytest

from mastwatch import Settings
from mastwatch.catalog import discover_queries
from mastwatch.config import DEFAULTS
from mastwatch.plans import report as report_module
from mastwatch.plans.backfill import (
    backfill_reports,
    list_completed_days,
    report_ledger,
)
from mastwatch.plans.diagnosis import diagnosis_ledger
from mastwatch.plans.report import run_quality_report
from mastwatch.plans.rerun import compare_findings, rerun_day
from mastwatch.sources.lookups import load_lookups
from mastwatch.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    DEAD,
    KPI_HEADER,
    NO_THROUGHPUT,
    timestamp_at,
    counter_row,
    day,
    make_df,
    kpi_row,
    make_lookups,
    register_row,
    write_file,
    write_warehouse,
    write_worked_example,
)
from tests.comparison import assert_matches_definition, collect_sorted_rows

TABLES = ("coverage", "findings", "site_summary", "summary")


def read_snapshot_tables(snapshot) -> dict:
    return {table: collect_sorted_rows(snapshot.read(table)) for table in TABLES}


def inject_failure_before_summary(monkeypatch, after_steps: int = 0) -> None:
    """Make `summarize` fail after `after_steps` calls, once that step's other tables are written."""
    original_summarize = report_module.summarize
    allowed_calls = iter(range(after_steps))

    def summarize_or_fail(*args):
        if next(allowed_calls, None) is None:
            raise ConnectionError("stopped for the test")
        return original_summarize(*args)

    monkeypatch.setattr(report_module, "summarize", summarize_or_fail)


def test_worked_example_end_to_end(spark, landing, store, tmp_path):
    lookups = load_lookups(spark, *write_worked_example(landing, tmp_path), DAY)
    settings = Settings(coverage_threshold=3)
    report = run_quality_report(spark, str(landing), lookups, store.path, settings)

    summary = collect_sorted_rows(report.read("summary"), "position", "test", "result")
    assert [result for _, _, result in summary] == [9, 1, 1, 1, 1, 1, 1] + [0] * 10
    assert summary[6][:2] == (7, "Sites with all 2g KPIs issue: ")
    assert collect_sorted_rows(report.read("coverage"), "kpi_time", "site_count") == [
        (timestamp_at(1), 3)
    ]
    assert collect_sorted_rows(
        report.read("site_summary"), "tech", "site", "issue_count"
    ) == [(2, "T0005X", 2)]
    assert collect_sorted_rows(report.read("quarantine"), "file_name", "reason") == [
        ("b.csv", "malformed")
    ]

    columns = [
        "site",
        "rule",
        DEFAULTS.kpi_columns[0],
        "other_fields.Integrity",
        "soac_date_2g",
        "unsync_flag",
    ]
    assert collect_sorted_rows(report.read("findings"), *columns) == [
        ("T0001X", "availability", "40.97", "100%", "2020-01-01", None),
        ("T0001X", "payload", "40.97", "100%", "2020-01-01", None),
        ("T0002X", "throughput", None, None, "2020-01-01", None),
        ("T0005X", "all_kpis", "40.96", "100%", "2020-01-01", 0),
    ]
    rerun_report = run_quality_report(
        spark, str(landing), lookups, store.path, settings
    )
    assert read_snapshot_tables(rerun_report) == read_snapshot_tables(report)


def test_empty_export_produces_empty_tables_and_zero_counts(spark, landing, store):
    write_file(landing, "empty.csv", ["banner", KPI_HEADER])
    report = run_quality_report(spark, str(landing), make_lookups(spark), store.path)
    assert (
        collect_sorted_rows(report.read("summary"), "run_day", "result")
        == [(DAY, 0)] * 17
    )
    assert [report.read(table).count() for table in TABLES[:3]] == [0, 0, 0]
    assert {"rule", "soac_date_l900", "unsync_flag"} <= set(
        report.read("findings").columns
    )


def test_failed_run_publishes_nothing(spark, landing, store, tmp_path, monkeypatch):
    lookups = load_lookups(spark, *write_worked_example(landing, tmp_path), DAY)
    inject_failure_before_summary(monkeypatch)
    with pytest.raises(ConnectionError):
        run_quality_report(spark, str(landing), lookups, store.path)
    assert store.snapshot().tables == {}


def test_resumed_backfill_processes_only_incomplete_days(
    spark, awkward_dir, store, monkeypatch
):
    warehouse = Warehouse(spark, awkward_dir)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        inject_failure_before_summary(patch, after_steps=1)
        backfill_reports(warehouse.kpi, warehouse.lookups, store, days_per_step=2)
    partial_snapshot = store.snapshot()
    assert list_completed_days(partial_snapshot) == [day(-2), day(0)]
    assert partial_snapshot.partitions("findings") == [str(day(0))]

    ledger_df = backfill_reports(warehouse.kpi, warehouse.lookups, store)
    assert_matches_definition(
        ledger_df, discover_queries()["report_backfill"], awkward_dir
    )
    final_snapshot = store.snapshot()
    assert set(partial_snapshot.folders("findings")) < set(
        final_snapshot.folders("findings")
    )

    assert collect_sorted_rows(
        backfill_reports(warehouse.kpi, warehouse.lookups, store)
    ) == collect_sorted_rows(ledger_df)
    assert store.snapshot().number == final_snapshot.number


def test_date_range_backfill_writes_sorted_site_summaries(spark, awkward_dir, store):
    warehouse = Warehouse(spark, awkward_dir)
    ledger_df = backfill_reports(
        warehouse.kpi, warehouse.lookups, store, first_day=day(1), last_day=day(3)
    )
    assert collect_sorted_rows(ledger_df, "run_day") == [(day(1),), (day(2),)]
    for partition_dir in store.snapshot().folders("site_summary"):
        written_keys = [
            (row["tech"], row["site"])
            for row in pq.read_table(partition_dir, partitioning=None).to_pylist()
        ]
        assert len(written_keys) > 10 and written_keys == sorted(written_keys)


def test_rerun_rebuilds_full_report_for_target_day_only(spark, store):
    kpi_df = make_df(
        spark, "kpi_hourly", [kpi_row("T0001X", hour, DEAD) for hour in (0, 24)]
    )
    late_df = make_df(spark, "kpi_hourly", [kpi_row("T0001X", 25, DEAD)]).drop(
        "delivered_at"
    )
    lookups = make_lookups(
        spark, [register_row("T0001", day(offset)) for offset in (0, 1)]
    )
    backfill_reports(kpi_df, lookups, store)
    before = store.snapshot()

    for _ in range(2):
        rerun_day(day(1), kpi_df, late_df, lookups, store)
    after = store.snapshot()
    changes_df = compare_findings(before, after)
    assert collect_sorted_rows(changes_df, "findings_before", "findings_after") == [
        (1, 1),
        (1, 2),
    ]
    assert collect_sorted_rows(report_ledger(after)) == [
        (day(0), 1, 1, 1, 1),
        (day(1), 2, 2, 2, 1),
    ]
    assert before.folders("findings")[0] in after.folders("findings")


def test_attached_counters_are_partitioned_by_day_and_do_not_affect_counts(
    spark, store, tmp_path
):
    counter_rows = [
        counter_row("counters_2g_nsn", f"T0001{n}", h) for n in "AB" for h in (0, 24)
    ]
    data_dir = write_warehouse(
        tmp_path / "tables",
        kpi_hourly=[kpi_row("T0001X", hour, NO_THROUGHPUT) for hour in (0, 1, 24)],
        site_register=[register_row("T0001", day(offset)) for offset in (0, 1)],
        counters_2g_nsn=counter_rows,
    )
    warehouse = Warehouse(spark, data_dir)
    settings = Settings(attach_counters=True)
    backfill_reports(
        warehouse.kpi, warehouse.lookups, store, settings=settings, counters=warehouse
    )
    before = store.snapshot()
    ledger_rows = collect_sorted_rows(diagnosis_ledger(before).filter("tech = 2"))
    assert ledger_rows == [(day(0), 2, 2, 3, 1, 2), (day(1), 2, 1, 2, 0, 2)]

    rerun_day(day(1), warehouse.kpi, warehouse.kpi.limit(0), warehouse.lookups, store)
    after = store.snapshot()
    assert read_snapshot_tables(after) == read_snapshot_tables(before)
    assert (
        after.folders("throughput_diagnosis_2g")
        == before.folders("throughput_diagnosis_2g")[:1]
    )
