"""Gaps-and-islands operations on consecutive hours or days.

``consecutive_runs`` and ``merge_intervals`` sort each key's rows in one window partition. Aggregate
to one row per key and step first, so the time range bounds the partition size even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, row_number

from mastwatch.functions.times import hour_start


def consecutive_runs(
    rows: DataFrame, keys: Sequence[str], step: str, *aggregates: Column
) -> DataFrame:
    """Return one row per key and maximal run of consecutive steps, from ``first`` to ``last``."""
    run_id = col(step) - row_number().over(Window.partitionBy(*keys).orderBy(step))
    return (
        rows.withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(F.min(step).alias("first"), F.max(step).alias("last"), *aggregates)
        .drop("_run")
    )


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[first, last]`` intervals for each key.

    Merging is idempotent and order-independent, so stored intervals can be updated incrementally.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.groupBy(*keys, "first")
        .agg(F.max("last").alias("last"))
        .withColumn("_after_gap", col("first") > prev_max_end + 1)
        .withColumn("_run", count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("_run")
    )


def hour_interval_columns() -> list[Column]:
    """Convert an interval of hour numbers to ``first_hour``, ``last_hour`` and ``hour_count``."""
    return [
        hour_start("first").alias("first_hour"),
        hour_start("last").alias("last_hour"),
        expr("last - first + 1 AS hour_count"),
    ]
