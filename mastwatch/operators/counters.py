"""Merge raw vendor counters by node and hour, and join them to findings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, lit

from mastwatch.algorithms.joins import join_hot_keys, skewed_left_join
from mastwatch.config import DEFAULTS, CounterFeed, Settings
from mastwatch.functions.compose import stack_tables, with_columns_once
from mastwatch.functions.identifiers import node_id_of, site_id_of
from mastwatch.validation import require_columns
from mastwatch.workspace import checkpoint, materialize

VendorTables = Mapping[CounterFeed, DataFrame]

NODE_HOUR_KEYS = ["node", "kpi_time"]
SITE_HOUR_KEYS = ["site_id", "kpi_time"]


def _normalize_node_column(feed: CounterFeed, table: DataFrame) -> DataFrame:
    """Rename the vendor-specific node column, or its export header, to ``node``."""
    table = table.withColumnsRenamed(
        {feed.node_header: feed.node_column, "Time": "kpi_time"}
    )
    require_columns(table, [feed.node_column, "kpi_time"], feed.table)
    return table.withColumnRenamed(feed.node_column, "node")


def union_counter_tables(tables: VendorTables) -> DataFrame:
    """Union all vendor tables, adding ``tech`` and ``vendor`` columns."""
    return stack_tables(
        _normalize_node_column(feed, table).withColumns(
            {"tech": lit(feed.tech), "vendor": lit(feed.vendor)}
        )
        for feed, table in tables.items()
    )


def with_node_site(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the ``site_id`` extracted from the ``node`` name."""
    return with_columns_once(
        df, {"site_id": site_id_of("node", settings.site_id_pattern)}
    )


def _union_with_vendor_prefixes(
    tables: VendorTables,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the union with vendor-prefixed counters, and each vendor's counter column names."""
    vendor_dfs, columns_by_vendor = [], {}
    for feed, table in tables.items():
        df = _normalize_node_column(feed, table)
        renames = {
            name: f"{feed.vendor}_{name}"
            for name in df.columns
            if name not in NODE_HOUR_KEYS
        }
        vendor_dfs.append(
            df.withColumnsRenamed(renames).withColumn("_vendor", lit(feed.vendor))
        )
        columns_by_vendor[feed.vendor] = [f"`{name}`" for name in renames.values()]
    return stack_tables(vendor_dfs), columns_by_vendor


def _outer_join_vendors(df: DataFrame, counters: Mapping[str, list[str]]) -> DataFrame:
    """Emulate a full outer join of the vendors with joins that allow skew splitting or broadcast.

    Spark supports neither for a full outer join. Nearly every node-hour has a single vendor and
    passes through unchanged, as do null keys; only those seen during a vendor swap are joined.
    """
    shared_keys = (
        df.dropna(subset=NODE_HOUR_KEYS)
        .groupBy(*NODE_HOUR_KEYS)
        .agg(
            array(*(bool_or(col("_vendor") == vendor) for vendor in counters)).alias(
                "seen"
            )
        )
        .filter("size(array_remove(seen, false)) > 1")
    )
    shared_keys = materialize(shared_keys, "shared-node-hours")

    join_inputs = []
    for index, (vendor, columns) in enumerate(counters.items()):
        vendor_df = df.filter(col("_vendor") == vendor).select(
            *NODE_HOUR_KEYS, *columns
        )
        placeholders = shared_keys.filter(f"NOT seen[{index}]").select(*NODE_HOUR_KEYS)
        join_inputs.append(
            stack_tables(
                [vendor_df.join(shared_keys, NODE_HOUR_KEYS, "left_semi"), placeholders]
            )
        )
    joined = reduce(
        lambda acc, other: join_hot_keys(other, acc, NODE_HOUR_KEYS), join_inputs
    )
    return (
        df.join(shared_keys, NODE_HOUR_KEYS, "left_anti")
        .drop("_vendor")
        .unionByName(joined)
    )


def _with_ids(df: DataFrame, settings: Settings) -> DataFrame:
    counter_cols = [f"`{name}`" for name in df.columns if name not in NODE_HOUR_KEYS]
    site_id = site_id_of("node", settings.site_id_pattern).alias("site_id")
    return df.select(
        *NODE_HOUR_KEYS, site_id, node_id_of("node").alias("node_id"), *counter_cols
    )


def merge_counters(tables: VendorTables, settings: Settings = DEFAULTS) -> DataFrame:
    """Merge one technology's counters into a row per node, hour and combination of vendor rows.

    A vendor without a matching row contributes nulls, and every input row is preserved.
    """
    return _with_ids(
        _outer_join_vendors(*_union_with_vendor_prefixes(tables)), settings
    )


def attach_counters(
    findings: DataFrame, tables: VendorTables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join each finding to the merged counters of every node at its site in that hour.

    A finding without counters appears once. Only site-hours that have a finding are merged.
    ``findings`` is read several times, so pass a materialized table.
    """
    counter_df, columns_by_vendor = _union_with_vendor_prefixes(tables)
    counter_df = with_node_site(counter_df, settings)
    finding_keys = findings.select(*SITE_HOUR_KEYS).distinct()
    matched = join_hot_keys(counter_df, finding_keys, SITE_HOUR_KEYS, "left_semi").drop(
        "site_id"
    )
    merged = _with_ids(
        _outer_join_vendors(materialize(matched, "wanted-counters"), columns_by_vendor),
        settings,
    )
    return skewed_left_join(findings, checkpoint(merged), SITE_HOUR_KEYS)
