"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ranked by the ``order`` columns descending.

    Spark also applies the window group limit before the shuffle, so each task shuffles only one
    row for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    return (
        rows.withColumn("_age", row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
