"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, median, percentile_approx

from mastwatch.workspace import materialize

# Spark's built-in median holds all distinct values of a group in the memory of one task.
MAX_VALUES_IN_ONE_TASK = 1_000_000


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    max_group_size: int,
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the exact ``median`` of ``value`` per key. Keys and values must be non-null.

    If ``max_group_size`` is too large for one task, a quantile sketch with a guaranteed rank error
    of ``1 / accuracy`` first bounds each median. Values outside the bounds are only counted, and
    the few distinct values within them are sorted. This path reads ``rows`` twice.
    """
    if max_group_size <= MAX_VALUES_IN_ONE_TASK:
        return rows.groupBy(*keys).agg(median(value).alias("median"))

    margin = 3 / accuracy
    bounds_expr = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = materialize(
        rows.groupBy(*keys).agg(bounds_expr.alias("_bracket")), "median-brackets"
    )
    clamped = least(greatest(value, col("_bracket")[0]), col("_bracket")[1])
    counts = (
        rows.join(bounds, list(keys)).groupBy(*keys, clamped.alias("_value")).count()
    )

    group_window = Window.partitionBy(*keys)
    cumulative_counts = counts.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy("_value")),
            "_size": F.sum("count").over(group_window),
        }
    )
    lower = expr("min(_value) FILTER (WHERE 2 * _through >= _size)")
    upper = expr("min(_value) FILTER (WHERE 2 * _through > _size)")
    return cumulative_counts.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))
