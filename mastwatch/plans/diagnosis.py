"""Join throughput findings to the raw counters that throughput should be derived from."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit

from mastwatch.config import COUNTER_FEEDS, DEFAULTS, Settings
from mastwatch.days import run_days, time_range_filter
from mastwatch.functions.compose import (
    cross_join_values,
    stack_tables,
    sum_with_zero_fill,
)
from mastwatch.operators.counters import attach_counters
from mastwatch.operators.readings import ROW_COLUMNS
from mastwatch.sources.store import Transaction, Snapshot, TableStore
from mastwatch.sources.warehouse import Warehouse
from mastwatch.workspace import staged

DIAGNOSIS_TABLES = {
    feed.tech: f"throughput_diagnosis_{feed.tech}g" for feed in COUNTER_FEEDS
}


def diagnose_throughput(
    findings: DataFrame,
    warehouse: Warehouse,
    tech: int,
    store: TableStore,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Publish and return a technology's diagnosis for the given days (all days by default)."""
    with store.update() as txn:
        write_diagnosis(txn, findings, warehouse, tech, days, warehouse.settings)
    return txn.read(DIAGNOSIS_TABLES[tech], days)


def write_diagnosis(
    txn: Transaction,
    findings: DataFrame,
    warehouse: Warehouse,
    tech: int,
    days: Sequence[date] | None,
    settings: Settings = DEFAULTS,
) -> None:
    """Join throughput findings to their sites' node counters and write ``throughput_diagnosis_<N>g``.

    The join fans out to a site's nodes, so a separate table avoids inflating finding counts.
    If ``days`` is given, only those partitions are overwritten.
    """
    if tech not in DIAGNOSIS_TABLES:
        raise ValueError(f"no vendor has counters for technology {tech}")
    if days is not None:
        findings = findings.filter(col("run_day").isin(*days))
    finding_cols = [*ROW_COLUMNS, "site_id", "throughput", "payload"]
    throughput_findings = findings.filter(
        (col("tech") == tech) & (col("rule") == "throughput")
    )
    with staged(
        throughput_findings.select(*finding_cols), "findings"
    ) as throughput_findings:
        counters = warehouse.counters(
            tech, times=time_range_filter(throughput_findings)
        )
        joined = attach_counters(throughput_findings, counters, settings)
        counter_cols = [
            f"`{name}`" for name in joined.columns if name not in finding_cols
        ]
        txn.replace(
            DIAGNOSIS_TABLES[tech],
            joined.select(*finding_cols, *counter_cols),
            ["run_day"],
            days,
        )


def diagnosis_ledger(report: Snapshot) -> DataFrame:
    """Return throughput finding counts and counter match statistics per reported day and technology."""
    findings = report.read("findings").filter("rule = 'throughput'")
    count_dfs = [findings.selectExpr("run_day", "tech", "1 AS findings")]
    for tech, table in DIAGNOSIS_TABLES.items():
        volume_cols = [
            f"{feed.vendor}_volume_kbit" for feed in COUNTER_FEEDS if feed.tech == tech
        ]
        count_dfs.append(
            report.read(table).select(
                "run_day",
                lit(tech).alias("tech"),
                lit(1).alias("diagnosis_rows"),
                isnull("node").cast("int").alias("unmatched_rows"),
                (greatest(*volume_cols) > 0).cast("int").alias("traffic_rows"),
            )
        )
    counts = stack_tables(count_dfs).filter(col("tech").isin(*DIAGNOSIS_TABLES))
    groups = cross_join_values(
        run_days(report.read("summary")), tech=list(DIAGNOSIS_TABLES)
    )
    return sum_with_zero_fill(counts, groups, counts.columns[2:])
