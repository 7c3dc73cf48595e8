"""Parsers for the three kinds of delivered file: KPI exports, counter exports and unsync sheets.

Each has a ``parse_*`` function that returns every data line, and a function that builds a table
from the valid lines. :func:`mastwatch.sources.records.rejected_lines` returns the invalid ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit, lower

from mastwatch.config import (
    COMMON_COUNTERS,
    COUNTER_FEEDS,
    DEFAULTS,
    CounterFeed,
    Settings,
)
from mastwatch.functions.cells import exact_int, is_malformed, to_number
from mastwatch.functions.compose import case_by_key
from mastwatch.functions.csv_fields import split_fields
from mastwatch.functions.identifiers import site_id_of
from mastwatch.functions.times import hour_label_to_time
from mastwatch.sources.deliveries import Delivery
from mastwatch.sources.records import Layout, parse_records

REMARK_HEADER = "Remark"

_LINE_COLUMNS = ("run_day", "file_id", "file_name", "line_no")


def kpi_layout(settings: Settings = DEFAULTS) -> Layout:
    """Return the layout that maps required and optional KPI headers to canonical column names."""
    return Layout(
        required={"kpi_time": ("Time",), "site": ("SITE",)},
        optional={kpi.column: kpi.header for kpi in settings.kpis}
        | {"remark": REMARK_HEADER},
        time_format=settings.time_format,
        checks={"malformed": is_malformed(settings)},
    )


def parse_kpi_exports(delivery: Delivery, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the data lines of KPI exports, regardless of column order."""
    return parse_records(delivery, kpi_layout(settings))


def kpi_records(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid records with canonical names. Unknown columns are kept in ``other_fields``."""
    fields = ["kpi_time", "site", *settings.kpi_columns, "remark", "other_fields"]
    return parsed.filter("reason IS NULL").select(
        *_LINE_COLUMNS, "delivered_at", *fields
    )


def extra_columns(delivery: Delivery, settings: Settings = DEFAULTS) -> DataFrame:
    """Return, per ``run_day``, each ``column_name`` in a valid header that no check uses."""
    header = split_fields(col("header_text"))
    known_names = ["", "Time", "SITE", *(kpi.header for kpi in settings.kpis)]
    extra_names = explode(array_except(header, lit(known_names))).alias("column_name")
    valid_files_df = delivery.files().filter(kpi_layout(settings).fits(header))
    return valid_files_df.select("run_day", extra_names).distinct()


def parse_counter_exports(
    delivery: Delivery, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the data lines of counter exports from any supported vendor."""
    required = {
        "kpi_time": ("Time",),
        "node": tuple(feed.node_header for feed in COUNTER_FEEDS),
    }
    return parse_records(delivery, Layout(required, time_format=settings.time_format))


def counter_values(parsed: DataFrame) -> DataFrame:
    """Unpivot to one row per record and counter, so new counters need no schema change.

    Vendor and technology are derived from the node header because the file name is unreliable.
    """
    header = col("node_header")
    vendor = case_by_key(
        header, {feed.node_header: feed.vendor for feed in COUNTER_FEEDS}
    )
    tech = case_by_key(header, {feed.node_header: feed.tech for feed in COUNTER_FEEDS})
    counter = explode("other_fields").alias("counter_name", "cell")
    return (
        parsed.filter("reason IS NULL")
        .withColumns({"vendor": vendor, "tech": tech})
        .select(*_LINE_COLUMNS, counter, "vendor", "tech", "node", "kpi_time")
        .withColumn("counter_value", to_number(col("cell")))
        .drop("cell")
    )


def vendor_table(counters_df: DataFrame, feed: CounterFeed) -> DataFrame:
    """Filter :func:`counter_values` to one vendor feed and pivot to one column per counter."""
    feed_df = counters_df.filter(
        (col("tech") == feed.tech) & (col("vendor") == feed.vendor)
    )
    wide_df = (
        feed_df.withColumn("counter_name", lower("counter_name"))
        .groupBy("file_id", "line_no", col("node").alias(feed.node_column), "kpi_time")
        .pivot("counter_name")
        .agg(F.max("counter_value"))
        .drop("file_id", "line_no")
    )
    missing_counters = [name for name in COMMON_COUNTERS if name not in wide_df.columns]
    return wide_df.withColumns(
        dict.fromkeys(missing_counters, lit(None).cast("double"))
    )


def parse_unsync_sheets(delivery: Delivery) -> DataFrame:
    """Parse the data lines of unsync sheets, whose hour column names change daily."""
    layout = Layout(
        required={"site_name": ("site_id",)}, optional={"total": "DAILY_SUMMATION"}
    )
    return parse_records(delivery, layout)


def sheet_flags(parsed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Unpivot to one row per record and hour column, usable as a report's unsync lookup."""
    cell = explode("other_fields").alias("hour_label", "cell")
    return (
        parsed.filter("reason IS NULL")
        .withColumn("site_id", site_id_of("site_name", settings.site_id_pattern))
        .select(*_LINE_COLUMNS, cell, "site_name", "site_id")
        .withColumn("kpi_time", hour_label_to_time(col("hour_label")))
        .withColumn("number", to_number(col("cell")))
        .withColumn("unsync_flag", exact_int(col("number")))
        .drop("cell", "number")
    )
