"""Helpers for running NumPy code in Spark tasks and materializing intermediate results."""

import io
import threading
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from mastwatch.sources.filesystem import hadoop_path
from mastwatch.workspace import materialize, new_shared_path, staged

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_contexts_with_library = weakref.WeakSet()
_cleanup_ref_counts = Counter()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path, file_system = hadoop_path(
            spark, f"{new_shared_path(spark, package_dir.name)}.zip"
        )
        stream = file_system.create(path, False)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
        _contexts_with_library.add(spark.sparkContext)


def map_batches(table: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this library to the executors."""
    ship_library(table.sparkSession)
    return table.mapInArrow(lambda batches: func(batches), schema)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each job ends rather than on garbage collection."""
    with _lock:
        needs_override = (
            _cleanup_ref_counts[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        )
        if needs_override:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _lock:
            if needs_override:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def keep(table: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in the shared directory and delete its shuffle files."""
    with _eager_shuffle_cleanup(table.sparkSession):
        return materialize(table, label)


@contextmanager
def keep_briefly(table: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`keep`, but for a large result that is only needed inside the ``with`` block."""
    with _eager_shuffle_cleanup(table.sparkSession), staged(
        table, label
    ) as materialized:
        yield materialized


def add_running_total(
    df: DataFrame, order: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running total of ``amount`` excluding the current row.

    Rows are range-partitioned by ``order``, so only the per-partition totals go to a single task.
    """
    partitioned = keep(
        df.orderBy(*order).withColumn("_range", spark_partition_id()), "ranges"
    )
    totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        "_range", sum_preceding("total", Window.orderBy("_range")).alias("_start")
    )
    local_sum = sum_preceding(amount, Window.partitionBy("_range").orderBy(*order))
    with_offsets = partitioned.withColumn("_within", local_sum).join(offsets, "_range")
    return with_offsets.select(
        *df.columns, (col("_start") + col("_within")).alias(output_col)
    )


def sum_preceding(amount: Column | str, window: Window) -> Column:
    """Sum ``amount`` over the preceding rows in ``window``, returning 0 for the first row."""
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(amount).over(preceding_rows), lit(0))
