"""Ingest files from the landing area into tables and quarantine rejected lines.

Each job commits its target and quarantine tables atomically. Reloading a day overwrites its
partition, so ingestion is idempotent. Downstream jobs can use the output directory as their
warehouse.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mastwatch.config import DEFAULTS, Settings
from mastwatch.sources import exports
from mastwatch.sources.deliveries import (
    COUNTER_EXPORT,
    KPI_EXPORT,
    UNSYNC_SHEET,
    Delivery,
    read_delivery,
    steady_splits,
)
from mastwatch.sources.lookups import Source, load_deactivated, load_register
from mastwatch.sources.records import rejected_lines
from mastwatch.sources.store import TableStore, repartition_for_write
from mastwatch.workspace import run_concurrently, staged


def ingest_kpi_exports(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: Settings = DEFAULTS,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load KPI exports into ``kpi`` and ``kpi_quarantine``; return the stored ``kpi`` table."""
    with steady_splits(spark):
        delivery = read_delivery(spark, landing, KPI_EXPORT, days)
        parsed = exports.parse_kpi_exports(delivery, settings)
        to_records = partial(exports.kpi_records, settings=settings)
        return _load(delivery, parsed, to_records, output, "kpi")


def ingest_counter_exports(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: Settings = DEFAULTS,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load ``counters``, partitioned by day, technology and vendor, and quarantine rejected lines."""
    with steady_splits(spark):
        delivery = read_delivery(spark, landing, COUNTER_EXPORT, days)
        parsed = exports.parse_counter_exports(delivery, settings)
        return _load(
            delivery,
            parsed,
            exports.counter_values,
            output,
            "counters",
            "tech",
            "vendor",
        )


def ingest_unsync_sheets(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: Settings = DEFAULTS,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Load unsync sheets into ``unsync_flags``, one row per site-hour, and quarantine rejected lines."""
    with steady_splits(spark):
        delivery = read_delivery(spark, landing, UNSYNC_SHEET, days)
        parsed = exports.parse_unsync_sheets(delivery)
        to_flags = partial(exports.sheet_flags, settings=settings)
        return _load(delivery, parsed, to_flags, output, "unsync_flags")


def ingest_lists(
    spark: SparkSession,
    day: date,
    register: Source,
    deactivated: Source,
    output: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Load one day's lookup data into ``site_register`` and ``deactivated_list``."""
    lookup_tables = {
        "site_register": load_register(spark, register, day, settings),
        "deactivated_list": load_deactivated(spark, deactivated, day),
    }
    with TableStore(spark, output).update() as txn:
        for table, df in lookup_tables.items():
            txn.replace(table, df.filter(col("run_day") == day), ["run_day"], [day])


def _load(
    delivery: Delivery,
    parsed: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: str,
    table: str,
    *subpartition_cols: str,
) -> DataFrame:
    store = TableStore(parsed.sparkSession, output)
    with staged(parsed, "lines") as lines, store.update() as txn:
        overwrite = partial(txn.replace, partitions=delivery.days)
        rejected = repartition_for_write(rejected_lines(lines), "run_day")
        run_concurrently(
            store.spark,
            lambda: overwrite(table, transform(lines), ["run_day", *subpartition_cols]),
            lambda: overwrite(f"{table}_quarantine", rejected, ["run_day"]),
        )
    return txn.read(table)
