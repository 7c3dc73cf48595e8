"""The daily quality report: coverage, findings, site summary and summary."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import create_value_grid, stack_tables
from mastwatch.operators.coverage import count_hourly_coverage, filter_low_coverage
from mastwatch.operators.findings import summarize_failing_sites, apply_exclusions
from mastwatch.operators.rules import find_failures
from mastwatch.operators.summary import summarize
from mastwatch.plans.diagnosis import DIAGNOSIS_TABLES, write_diagnosis
from mastwatch.sources.deliveries import KPI_EXPORT, read_delivery, steady_splits
from mastwatch.sources.exports import extra_columns, kpi_records, parse_kpi_exports
from mastwatch.sources.lookups import Lookups, load_lookups
from mastwatch.sources.records import rejected_lines
from mastwatch.sources.store import (
    Transaction,
    Snapshot,
    TableStore,
    repartition_for_write,
)
from mastwatch.sources.warehouse import Warehouse
from mastwatch.validation import InputError
from mastwatch.workspace import cached, run_concurrently, staged

RUN_DAY_PARTITION = ["run_day"]

_SORT_KEYS = ["run_day", "position"]


def run_quality_report(
    spark: SparkSession,
    landing: str,
    lookups: Lookups,
    output: str,
    settings: Settings = DEFAULTS,
    days: Sequence[date] | None = None,
    counters: Warehouse | None = None,
) -> Snapshot:
    """Validate the KPI exports in the date directories under ``landing`` and publish the report.

    The :func:`write_report` tables, ``quarantine`` and ``extra_columns`` (extra column names) are
    committed to ``output`` atomically. Only partitions for days with an export are overwritten,
    so the job can write to the same directory daily and is safe to rerun.

    Raises:
        InputError: If there is no KPI export, or a lookup table is missing a required column.
    """
    lookup_sources = (lookups.register, lookups.deactivated, lookups.unsync)
    lookups = load_lookups(spark, *lookup_sources, settings=settings)
    store = TableStore(spark, output)
    with steady_splits(spark), store.update() as txn:
        delivery = read_delivery(spark, landing, KPI_EXPORT, days)
        overwrite = partial(
            txn.replace, partition_by=RUN_DAY_PARTITION, partitions=delivery.days
        )
        with staged(parse_kpi_exports(delivery, settings), "lines") as parsed:
            records = kpi_records(parsed, settings)
            run_concurrently(
                spark,
                lambda: write_report(
                    txn, records, lookups, delivery.days, settings, counters
                ),
                lambda: overwrite(
                    "quarantine",
                    repartition_for_write(rejected_lines(parsed), *RUN_DAY_PARTITION),
                ),
                lambda: overwrite("extra_columns", extra_columns(delivery, settings)),
            )
    return store.snapshot()


def write_report(
    txn: Transaction,
    kpi: DataFrame,
    lookups: Lookups,
    days: Sequence[date],
    settings: Settings = DEFAULTS,
    counters: Warehouse | None = None,
) -> None:
    """Overwrite ``coverage``, ``findings``, ``site_summary`` and ``summary`` for the given days.

    KPI rows are scanned twice: for the rules and for the hourly counts. The summary is computed
    from the other three tables as written, so it is always consistent with them. If
    ``attach_counters`` is set, the throughput diagnosis is also written using the ``counters``
    warehouse; otherwise, any stale diagnosis for these days is deleted.
    """
    if settings.attach_counters and counters is None:
        raise InputError(
            "attach_counters is set, but no warehouse with counters was given"
        )
    kpi, lookups = kpi.filter(col("run_day").isin(*days)), lookups.for_days(days)
    overwrite = partial(txn.replace, partition_by=RUN_DAY_PARTITION, partitions=days)

    def write_rule_results() -> None:
        with staged(find_failures(kpi, settings), "failures") as failures:
            site_summary = summarize_failing_sites(failures, lookups, settings)
            run_concurrently(
                txn.spark,
                lambda: overwrite(
                    "findings",
                    sort_by_day_and_rule(apply_exclusions(failures, lookups, settings)),
                ),
                lambda: overwrite("site_summary", sort_by_site(site_summary)),
            )

    def refresh_diagnosis(tech: int, table: str) -> None:
        if settings.attach_counters:
            write_diagnosis(
                txn, txn.read("findings", days), counters, tech, days, settings
            )
        elif table in txn:
            overwrite(table, txn.read(table, partitions=[]))

    with cached(count_hourly_coverage(kpi, settings)) as hourly_counts:
        coverage = repartition_for_write(
            filter_low_coverage(hourly_counts, settings), *RUN_DAY_PARTITION
        ).sortWithinPartitions(*_SORT_KEYS)
        run_concurrently(
            txn.spark, write_rule_results, lambda: overwrite("coverage", coverage)
        )
        totals = stack_tables(
            [hourly_counts, create_value_grid(txn.spark, run_day=days)]
        )
        result_dfs = (
            txn.read(table, days) for table in ("coverage", "findings", "site_summary")
        )
        overwrite(
            "summary",
            summarize(totals, *result_dfs, settings).sortWithinPartitions(*_SORT_KEYS),
        )
    run_concurrently(
        txn.spark,
        *(partial(refresh_diagnosis, *entry) for entry in DIAGNOSIS_TABLES.items())
    )


def sort_by_day_and_rule(findings: DataFrame) -> DataFrame:
    """Sort findings within partitions by day, technology and rule for a day-partitioned write.

    This is the largest table and each task covers only a few days, so it is written without a shuffle.
    """
    return findings.sortWithinPartitions("run_day", "tech", "rule")


def sort_by_site(site_summary: DataFrame) -> DataFrame:
    """Sort the site summary by day, technology and site for writing."""
    return site_summary.orderBy("run_day", "tech", "site")
