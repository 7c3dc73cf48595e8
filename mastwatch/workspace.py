"""Storage for intermediate results that must survive the loss of an executor."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mastwatch.sources.filesystem import hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder for the life of the
    process. On a cluster no such folder is shared, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="mastwatch-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared directory, truncating its lineage."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` as Parquet and read it back, truncating its lineage like :func:`checkpoint`.

    Downstream steps benefit from column pruning, and the planner chooses broadcast joins from the
    table's actual size instead of an estimate.
    """
    return _write_and_read(table, new_shared_path(table.sparkSession, label))


@contextmanager
def staged(table: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage a large table like :func:`materialize`, deleting its directory when the block exits."""
    staging_dir = new_shared_path(table.sparkSession, label)
    try:
        yield _write_and_read(table, staging_dir)
    finally:
        path, file_system = hadoop_path(table.sparkSession, staging_dir)
        file_system.delete(path, True)


def _write_and_read(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for reuse across actions and unpersist it when the block exits."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
