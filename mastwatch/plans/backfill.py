"""Backfill the daily report for historical days in resumable batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import list_days
from mastwatch.functions.compose import stack_tables
from mastwatch.operators.summary import RUN_TESTS
from mastwatch.plans.report import write_report
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import Snapshot, TableStore
from mastwatch.sources.warehouse import Warehouse


def backfill_reports(
    kpi: DataFrame,
    lookups: Lookups,
    store: TableStore,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = 7,
    settings: Settings = DEFAULTS,
    counters: Warehouse | None = None,
) -> DataFrame:
    """Write the report for each missing ``run_day`` in the range and return per-day row counts.

    Each batch processes several days in one set of Spark jobs and commits them atomically. A day
    is complete once its summary is published, so a restart reprocesses only incomplete days.
    """
    if days_per_step < 1:
        raise ValueError(f"days_per_step must be at least 1, not {days_per_step}")
    if first_day is not None:
        kpi = kpi.filter(col("run_day") >= first_day)
    if last_day is not None:
        kpi = kpi.filter(col("run_day") <= last_day)

    initial_snapshot = store.snapshot()
    pending_days = sorted(
        set(list_days(kpi)) - set(list_completed_days(initial_snapshot))
    )
    batches = [
        pending_days[i : i + days_per_step]
        for i in range(0, len(pending_days), days_per_step)
    ]
    if not batches and "summary" not in initial_snapshot:
        batches = [[]]
    for days in batches:
        with store.update() as txn:
            write_report(txn, kpi, lookups, days, settings, counters)
    return report_ledger(store.snapshot())


def list_completed_days(report: Snapshot) -> list[date]:
    """Return the days that have a published report."""
    return [date.fromisoformat(day) for day in report.partitions("summary")]


def report_ledger(report: Snapshot) -> DataFrame:
    """Return the clean row count and the row count of each result table per completed day."""
    totals = report.read("summary").filter(col("test") == RUN_TESTS["total"])
    row_counts = stack_tables(
        [
            totals.selectExpr("run_day", "result AS total_rows"),
            report.read("coverage").selectExpr("run_day", "1 AS coverage_rows"),
            report.read("findings").selectExpr("run_day", "1 AS finding_rows"),
            report.read("site_summary").selectExpr("run_day", "1 AS site_summary_rows"),
        ]
    )
    sum_exprs = (
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in row_counts.columns[1:]
    )
    return row_counts.groupBy("run_day").agg(*sum_exprs)
