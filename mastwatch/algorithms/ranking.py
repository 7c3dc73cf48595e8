"""Distributed row numbering that avoids sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from mastwatch.workspace import checkpoint


def add_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, equivalent to ``row_number`` partitioned by ``keys``.

    A global sort distributes each group across as many partitions as needed. A row's number is
    its position within its partition plus the group's row count in preceding partitions. The keys
    must be non-null, and the ordering must have no ties.
    """
    indexed = checkpoint(
        rows.orderBy(*keys, *order).withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("_partition")
    )
    offsets = (
        indexed.groupBy(*keys, "_partition")
        .agg(count("*").alias("size"), F.min("_place").alias("start"))
        .withColumn("_shift", cumulative_count - col("size") + 1 - col("start"))
        .drop("size", "start")
    )
    rank = (col("_place") + col("_shift")).cast("int")
    return indexed.join(offsets, [*keys, "_partition"]).select(
        *rows.columns, rank.alias(output_col)
    )
