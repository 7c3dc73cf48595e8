"""Streaming state that grows over time, stored in tables partitioned by ``kpi_day``.

A batch reads only the affected partitions and uses file statistics to skip irrelevant hours or
files within them. Its cost therefore depends on its own data, not on how long the stream has run.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from mastwatch.functions.compose import any_of
from mastwatch.sources.store import Transaction, repartition_for_write

KPI_DAY_PARTITION = ["kpi_day"]

# A batch that spans more days than this is treated as a backfill and reads its partitions in full.
_MAX_RANGES = 31


def with_kpi_day(df: DataFrame, time_column: str = "kpi_time") -> DataFrame:
    return df.withColumn("kpi_day", to_date(time_column))


@dataclass(frozen=True)
class Reach:
    """A batch's partitions (``days``) and a predicate (``nearby``) for stored rows it may match."""

    days: list[date]
    nearby: Column

    @classmethod
    def of(cls, batch: DataFrame, column: str) -> "Reach":
        """Build a filter for rows whose ``column`` is in any of the batch's daily min/max ranges."""
        data_type = batch.schema[column].dataType
        bound_exprs = [agg_fn(column).cast("string") for agg_fn in (F.min, F.max)]
        daily_bounds = batch.groupBy(*KPI_DAY_PARTITION).agg(*bound_exprs).collect()
        days = sorted(day for day, _, _ in daily_bounds)
        if len(daily_bounds) > _MAX_RANGES:
            return cls(days, lit(True))
        ranges = (
            [lit(bound).cast(data_type) for bound in row[1:]] for row in daily_bounds
        )
        return cls(days, any_of(col(column).between(*bounds) for bounds in ranges))

    def read(self, txn: Transaction, table: str) -> DataFrame:
        return txn.read(table, self.days).filter(self.nearby)


def append_days(txn: Transaction, table: str, df: DataFrame, order: str) -> DataFrame:
    """Append rows sorted by ``order``, the lookup key of later batches, and return them as stored."""
    sorted_df = repartition_for_write(df, *KPI_DAY_PARTITION).sortWithinPartitions(
        *KPI_DAY_PARTITION, order
    )
    return txn.append(table, sorted_df, KPI_DAY_PARTITION)


def replace_days(
    txn: Transaction, table: str, df: DataFrame, days: Sequence[date]
) -> None:
    txn.replace(
        table, repartition_for_write(df, *KPI_DAY_PARTITION), KPI_DAY_PARTITION, days
    )


def deduplicate_across_batches(
    txn: Transaction, table: str, df: DataFrame, keys: Sequence[str], scan_range: Reach
) -> DataFrame:
    """Return the distinct rows whose key was in no earlier batch, and record them in ``table``."""
    new_rows = df.distinct()
    if table in txn:
        new_rows = new_rows.join(scan_range.read(txn, table), list(keys), "left_anti")
    return append_days(txn, table, new_rows, keys[0])


def running_totals(
    txn: Transaction,
    table: str,
    increments: DataFrame,
    count_columns: Sequence[str],
    days: Sequence[date],
) -> DataFrame:
    """Sum the increments and the stored counts for ``days``, grouped by the non-count columns."""
    keys = [name for name in increments.columns if name not in count_columns]
    if table in txn:
        increments = increments.unionByName(
            txn.read(table, days).select(*increments.columns)
        )
    return increments.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
