"""Streaming jobs that report KPI findings and join throughput failures to vendor counters."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import list_days
from mastwatch.functions.compose import stack_tables
from mastwatch.operators.counters import (
    SITE_HOUR_KEYS,
    VendorTables,
    union_counter_tables,
    with_node_site,
)
from mastwatch.operators.findings import find_findings
from mastwatch.operators.readings import ROW_COLUMNS, with_site_id
from mastwatch.operators.rules import failing_readings, fails
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import Transaction, repartition_for_write
from mastwatch.streaming.daily_state import Reach, append_days
from mastwatch.streaming.runtime import AVAILABLE_NOW, Trigger, publish_batches
from mastwatch.workspace import checkpoint

PAIR_COLUMNS = (*ROW_COLUMNS, "vendor", "node", "volume_kbit", "active_ms")

_PENDING_PREFIX = "waiting-"


def start_findings(
    kpi: DataFrame,
    lookups: Lookups,
    output: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each batch's findings to the ``findings`` table, partitioned by technology and rule."""

    def append_findings(batch: DataFrame, txn: Transaction) -> None:
        findings = find_findings(batch, lookups.for_days(list_days(batch)), settings)
        txn.append(
            "findings",
            repartition_for_write(findings, "tech", "rule", "run_day"),
            ["tech", "rule"],
        )

    return publish_batches(kpi, output, append_findings, trigger)


def start_counter_pairs(
    kpi: DataFrame,
    counters: VendorTables,
    output: str,
    tech: int = 4,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``pairs`` table: throughput failures left-joined to counters on site and hour.

    An unmatched failure is written immediately with null counters, then replaced when matches
    arrive. Spark's stream-stream outer join cannot retract rows and requires a watermark, so both
    sides are stored by day, and each batch is joined with the stored rows for the same hours.
    Matched pairs are append-only. Pending failures are stored in one ``section`` partition per
    day, and only the partitions for the batch's days are rewritten.
    """
    failure_columns = [*ROW_COLUMNS, "site_id", "kpi_day"]
    counter_columns = [*PAIR_COLUMNS[len(ROW_COLUMNS) :], *SITE_HOUR_KEYS, "kpi_day"]
    failures = failing_readings(kpi, settings, [tech]).filter(fails("throughput"))
    tech_counters = union_counter_tables(counters).filter(col("tech") == tech)
    keyed_counters = with_node_site(tech_counters, settings).dropna(
        subset=SITE_HOUR_KEYS
    )
    combined = (
        stack_tables([failures, keyed_counters])
        .withColumn("kpi_day", coalesce(to_date("kpi_time"), "run_day"))
        .select(*PAIR_COLUMNS, "site_id", "kpi_day")
    )

    def update_pairs(batch: DataFrame, txn: Transaction) -> None:
        batch = checkpoint(batch)
        scan_range = Reach.of(batch, "kpi_time")
        new_failures = batch.filter("vendor IS NULL").select(*failure_columns)
        new_counters = batch.filter("vendor IS NOT NULL").select(*counter_columns)
        append_days(txn, "counters", new_counters, "kpi_time")
        all_counters = scan_range.read(txn, "counters").drop("kpi_day")
        dfs = [
            _join_counters(new_failures, all_counters),
            _unmatched_failures(new_failures, all_counters),
        ]
        sections = [f"{_PENDING_PREFIX}{day}" for day in scan_range.days]
        if "pairs" in txn:
            pending = with_site_id(txn.read("pairs", sections), settings).select(
                *failure_columns
            )
            dfs.append(
                _join_counters(
                    scan_range.read(txn, "failures"), new_counters.drop("kpi_day")
                )
            )
            dfs.append(_unmatched_failures(pending, new_counters))
        append_days(txn, "failures", new_failures, "kpi_time")
        updates = stack_tables(dfs).select(*PAIR_COLUMNS, "kpi_day", "section")
        txn.replace(
            "pairs", repartition_for_write(updates, "section"), ["section"], sections
        )

    return publish_batches(combined, output, update_pairs, trigger)


def _join_counters(failures: DataFrame, counters: DataFrame) -> DataFrame:
    return join_hot_keys(failures, counters, SITE_HOUR_KEYS).withColumn(
        "section", lit("paired")
    )


def _unmatched_failures(failures: DataFrame, counters: DataFrame) -> DataFrame:
    counter_keys = counters.select(*SITE_HOUR_KEYS).distinct()
    section = concat(lit(_PENDING_PREFIX), col("kpi_day").cast("string"))
    return join_hot_keys(
        failures, counter_keys, SITE_HOUR_KEYS, "left_anti"
    ).withColumn("section", section)
