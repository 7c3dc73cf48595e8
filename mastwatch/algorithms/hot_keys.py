"""Reuse one shuffle across several operations without sending a hot key to a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc

from mastwatch.functions.compose import holds

# Any key outside the 100 largest holds less than 1% of the rows.
MAX_HOT_KEYS = 100

# Matches the multiple of the median size that AQE uses to detect a skewed partition.
SKEW_FACTOR = 5


@dataclass(frozen=True)
class SkewRoute:
    """Partitioning strategy for either the non-skewed or the ``hot`` values of ``key``.

    The direct route repartitions non-skewed keys into ``tasks`` partitions up front, so later
    aggregations and windows that include the key need no further shuffle. When ``tasks`` is unset,
    the route selects the hot keys and leaves partial aggregation and shuffling to each operation.
    """

    key: str
    hot: Sequence
    tasks: int | None = None

    @property
    def direct(self) -> bool:
        return self.tasks is not None

    def send(self, rows: DataFrame) -> DataFrame:
        is_hot = null_safe_isin(self.key, self.hot)
        if self.direct:
            return rows.filter(~is_hot).repartition(self.tasks, self.key)
        return rows.filter(is_hot)


def find_hot_keys(counts: DataFrame, key: str, max_rows: int) -> tuple[int, list]:
    """Return the sum of ``count`` and up to ``MAX_HOT_KEYS`` hot keys.

    A key is hot if its row count exceeds ``max_rows`` or ``SKEW_FACTOR`` times the median count of
    the largest keys. A key may be null, and may have several rows in ``counts``.
    """
    sizes = counts.rollup(key).agg(F.sum("count").alias("size"))
    largest = sizes.orderBy(desc("size"), asc_nulls_first(key)).take(1 + MAX_HOT_KEYS)
    if not largest:
        return 0, []
    (_, total), *key_sizes = largest
    threshold = min(max_rows, SKEW_FACTOR * median(size for _, size in key_sizes))
    return total, [value for value, size in key_sizes if size > threshold]


def null_safe_isin(key: str, values: Sequence) -> Column:
    """Test whether ``key`` is in ``values``, which may include ``None``. Never returns null."""
    in_values = holds(col(key).isin([value for value in values if value is not None]))
    return in_values | col(key).isNull() if None in values else in_values
