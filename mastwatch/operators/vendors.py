"""Infer from the counter tables which vendor served a site at a given time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, to_date, when

from mastwatch.algorithms.as_of import as_of_join
from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.operators.counters import (
    VendorTables,
    union_counter_tables,
    with_node_site,
)
from mastwatch.workspace import materialize

UNKNOWN_VENDOR = "unknown"

_SITE_TECH_KEYS = ["tech", "site_id"]
_SITE_TECH_DAY_KEYS = [*_SITE_TECH_KEYS, "kpi_day"]
_NODE_DAY_KEYS = ["tech", "node", "kpi_day"]


def vendor_history(counters: VendorTables, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the timestamps at which ``vendor`` may have changed, per technology and site id.

    Single-vendor days need only their first report. Every timestamp is kept only for the few days
    with multiple vendors. Ties on a timestamp go to the first vendor in alphabetical order.
    """
    reports = (
        union_counter_tables(counters)
        .filter("kpi_time IS NOT NULL")
        .select(
            "tech", "node", "vendor", "kpi_time", to_date("kpi_time").alias("kpi_day")
        )
    )
    first_reports = reports.groupBy(*_NODE_DAY_KEYS, "vendor").agg(
        F.min("kpi_time").alias("kpi_time")
    )
    first_reports = materialize(
        with_node_site(first_reports, settings), "first-reports"
    ).dropna()

    vendor_count = count_distinct("vendor").alias("vendors")
    swap_days = (
        first_reports.groupBy(*_SITE_TECH_DAY_KEYS)
        .agg(vendor_count)
        .filter("vendors > 1")
    )
    swap_nodes = join_hot_keys(
        first_reports, swap_days, _SITE_TECH_DAY_KEYS, "left_semi"
    ).select(*_NODE_DAY_KEYS)
    swap_reports = with_node_site(
        reports.join(swap_nodes, _NODE_DAY_KEYS, "left_semi"), settings
    )
    grouped = first_reports.unionByName(swap_reports).groupBy(
        *_SITE_TECH_KEYS, "kpi_time"
    )
    return materialize(grouped.agg(F.min("vendor").alias("vendor")), "vendor-history")


def truncate_kpi_times(df: DataFrame, history: DataFrame) -> DataFrame:
    """Truncate ``kpi_time`` to midnight, unless the site's vendor may change during that day.

    Each row still resolves to the same vendor, and nearly all rows can then be aggregated by day
    before the vendor lookup.
    """
    day = to_date("kpi_time")
    midnight = day.cast("timestamp_ntz")
    change_days = history.filter(col("kpi_time") > midnight).select(
        *_SITE_TECH_KEYS, day.alias("kpi_day")
    )
    change_days = change_days.distinct().withColumn("_changing", lit(True))
    return (
        join_hot_keys(
            df.withColumn("kpi_day", day), change_days, _SITE_TECH_DAY_KEYS, "left"
        )
        .withColumn(
            "kpi_time", when(col("_changing"), col("kpi_time")).otherwise(midnight)
        )
        .select(*df.columns)
    )


def with_vendor(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the latest reporting ``vendor`` for the row's technology and site id as of ``kpi_time``."""
    return as_of_join(df, history, _SITE_TECH_KEYS, "kpi_time", "vendor").fillna(
        UNKNOWN_VENDOR, "vendor"
    )
