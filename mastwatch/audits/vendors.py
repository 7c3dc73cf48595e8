"""Data quality audits of raw vendor counters, and reconciliation of KPIs against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    to_date,
    when,
)

from mastwatch.algorithms.joins import forget_partitioning
from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.identifiers import site_id_of
from mastwatch.operators.counters import (
    VendorTables,
    union_counter_tables,
    with_node_site,
)
from mastwatch.operators.readings import with_site_id
from mastwatch.operators.rules import fails, screen_readings
from mastwatch.operators.scope import filter_accepted
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.operators.vendors import truncate_kpi_times, vendor_history, with_vendor
from mastwatch.workspace import materialize

_SITE_HOUR_KEYS = ["tech", "site_id", "kpi_time"]
_MS_PER_SECOND = 1000


def _distinct_techs(counters: VendorTables) -> list[int]:
    return sorted({feed.tech for feed in counters})


def reconcile_throughput(
    kpi_df: DataFrame,
    counters: VendorTables,
    tolerance: float = 0.2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return site-hours whose throughput is ``absent`` or ``differs`` from the counter-based value.

    Nodes are counted only for the few mismatched site-hours, to avoid shuffling all counters.
    """
    valid_df = union_counter_tables(counters).filter(
        "volume_kbit >= 0 AND active_ms > 0"
    )
    sum_kbit, sum_ms = (
        F.sum(col(name).cast("double")) for name in ("volume_kbit", "active_ms")
    )
    counter_kbps = (_MS_PER_SECOND * sum_kbit / sum_ms).alias("counter_kbps")
    expected_df = (
        with_node_site(valid_df.distinct(), settings)
        .groupBy(*_SITE_HOUR_KEYS)
        .agg(counter_kbps)
    )

    reported = col("throughput")
    expected = col("counter_kbps")
    is_absent = reported.isNull() | (reported == 0)
    exceeds_tolerance = F.abs(reported - expected) > tolerance * expected
    site_hours_df = to_site_hours(
        kpi_df, ["throughput"], settings, _distinct_techs(counters), by_site=False
    )
    mismatches_df = materialize(
        with_site_id(site_hours_df, settings)
        .join(expected_df, _SITE_HOUR_KEYS)
        .filter((expected > 0) & (is_absent | exceeds_tolerance))
        .withColumn("status", when(is_absent, "absent").otherwise("differs"))
        .withColumnRenamed("throughput", "reported_kbps"),
        "disagreeing-hours",
    )
    node_counts_df = (
        with_node_site(valid_df, settings)
        .join(mismatches_df, _SITE_HOUR_KEYS, "left_semi")
        .transform(forget_partitioning, "site_id")
        .groupBy(*_SITE_HOUR_KEYS)
        .agg(count_distinct("node").alias("node_count"))
    )
    columns = [
        "site",
        "tech",
        "kpi_time",
        "status",
        "reported_kbps",
        "counter_kbps",
        "node_count",
    ]
    return mismatches_df.join(node_counts_df, _SITE_HOUR_KEYS).select(*columns)


def compute_failure_rates_by_vendor(
    kpi_df: DataFrame,
    register: DataFrame,
    counters: VendorTables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the rule failure rate of accepted readings per run day, technology and vendor."""
    count_exprs = {
        "readings": count("*"),
        "failing_readings": count_if(fails()),
        "throughput_failures": count_if(fails("throughput")),
    }
    history = vendor_history(counters, settings)
    site_counts_df = (
        truncate_kpi_times(
            screen_readings(kpi_df, settings, _distinct_techs(counters)), history
        )
        .groupBy("run_day", *_SITE_HOUR_KEYS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return (
        with_vendor(filter_accepted(site_counts_df, register, settings), history)
        .groupBy("run_day", "tech", "vendor")
        .agg(*(F.sum(name).alias(name) for name in count_exprs))
        .withColumn("failing_share", col("failing_readings") / col("readings"))
    )


def profile_counters(
    counters: VendorTables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count data quality issues in the counter rows per technology, vendor and day.

    A row is ``unmatchable`` if it has no site id or timestamp, ``incomplete`` if its volume or
    active time is null, and ``impossible`` if either is negative or volume is positive with zero
    active time. A node-hour is ``repeated`` if it has multiple rows, and ``conflicting`` if their
    values differ.
    """
    impossible_sql = (
        "volume_kbit < 0 OR active_ms < 0 OR (volume_kbit > 0 AND active_ms = 0)"
    )
    conflicting_sql = (
        "min(volume_kbit) < max(volume_kbit) OR min(active_ms) < max(active_ms)"
    )
    node_hours_df = (
        union_counter_tables(counters)
        .groupBy("tech", "vendor", "node", "kpi_time")
        .agg(
            count("*").alias("size"),
            F.expr("count_if(volume_kbit IS NULL OR active_ms IS NULL)").alias(
                "incomplete"
            ),
            count_if(F.expr(impossible_sql)).alias("impossible"),
            F.expr(conflicting_sql).alias("conflicting"),
        )
    )
    has_time = col("kpi_time").isNotNull()
    has_key = has_time & col("node").isNotNull()
    is_matchable = has_time & site_id_of("node", settings.site_id_pattern).isNotNull()
    return node_hours_df.groupBy(
        "tech", "vendor", to_date("kpi_time").alias("kpi_day")
    ).agg(
        F.sum("size").alias("row_count"),
        F.sum(when(is_matchable, 0).otherwise(col("size"))).alias("unmatchable_rows"),
        F.sum("incomplete").alias("incomplete_rows"),
        F.sum("impossible").alias("impossible_rows"),
        count_if(has_key & (col("size") > 1)).alias("repeated_hours"),
        count_if(has_key & col("conflicting")).alias("conflicting_hours"),
    )


def find_overlapping_nodes(counters: VendorTables) -> DataFrame:
    """Find nodes reported by multiple vendors for the same time, which double-counts traffic."""
    vendors = sorted({feed.vendor for feed in counters})
    return (
        union_counter_tables(counters)
        .dropna(subset=["node", "kpi_time"])
        .groupBy("tech", "node", "kpi_time")
        .agg(*(bool_or(col("vendor") == vendor).alias(vendor) for vendor in vendors))
        .filter(sum(col(vendor).cast("int") for vendor in vendors) > 1)
        .groupBy("tech", "node")
        .agg(
            count("*").alias("overlap_hours"),
            F.min("kpi_time").alias("first_time"),
            F.max("kpi_time").alias("last_time"),
            concat_ws(",", *(when(bool_or(v), v) for v in vendors)).alias(
                "vendor_list"
            ),
        )
    )
