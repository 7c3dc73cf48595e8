"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.functions.compose import stack_tables, with_columns_once


def forget_partitioning(table: DataFrame, key: str) -> DataFrame:
    """Return the same rows with any partitioning by ``key`` hidden from the planner.

    AQE splits a hot key only if both sides of a join come directly from a shuffle and no
    downstream operator relies on the join's output partitioning. Apply this to a join input that
    was just grouped by the join keys, or to a join output that is about to be. It adds no shuffle
    to a broadcast join.
    """
    return with_columns_once(table, {key: col(key)})


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with ``lookup``, allowing AQE to split the hot keys of ``rows`` across tasks."""
    return rows.join(forget_partitioning(lookup, keys[-1]), list(keys), how)


def skewed_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with skew handling on both sides. Both inputs are read twice.

    Spark splits skewed partitions only on the left of a left join, but on both sides of an
    inner join.
    """
    unmatched = join_hot_keys(rows, lookup.select(*keys).distinct(), keys, "left_anti")
    return stack_tables([join_hot_keys(rows, lookup, keys), unmatched])
