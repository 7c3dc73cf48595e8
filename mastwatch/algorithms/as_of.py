"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    to_date,
    unix_date,
    when,
)

from mastwatch.functions.compose import stack_tables
from mastwatch.workspace import checkpoint


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest history row at or before each row's time, or null.

    ``history`` must have at most one row per key and time, and no nulls; the join keys in ``rows``
    must also be non-null. The inputs are unioned and forward-filled within each key and day,
    falling back to the last value from previous days. This avoids a range join regardless of how
    old the match is, and partitions hot keys by day.
    """
    changes = history.select(*keys, time_col, value_col, lit(False).alias("_is_row"))
    events = stack_tables([rows.withColumn("_is_row", lit(True)), changes])
    null_day_sentinel = lit(-(2**31))
    day = coalesce(unix_date(to_date(time_col)), null_day_sentinel)
    events = checkpoint(events.withColumn("_day", day))

    key_window = Window.partitionBy(*keys).orderBy("_day")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_values = (
        events.groupBy(*keys, "_day")
        .agg(max_by(value_col, when(~col("_is_row"), col(time_col))).alias("_closing"))
        .select(
            *keys,
            "_day",
            last("_closing", True).over(prior_days_window).alias("_opening")
        )
    )
    intraday_window = Window.partitionBy(*keys, "_day").orderBy(time_col, "_is_row")
    return (
        events.withColumn(value_col, last(value_col, True).over(intraday_window))
        .filter("_is_row")
        .join(opening_values, [*keys, "_day"])
        .select(*rows.columns, coalesce(value_col, "_opening").alias(value_col))
    )
