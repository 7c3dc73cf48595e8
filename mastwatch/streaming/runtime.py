"""Streaming sources and exactly-once micro-batch commits to a table store."""

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from mastwatch.config import COUNTER_FEEDS, CounterFeed
from mastwatch.sources.filesystem import Folder
from mastwatch.sources.store import Transaction, TableStore
from mastwatch.sources.warehouse import Warehouse
from mastwatch.validation import InputError

# The keyword arguments of ``DataStreamWriter.trigger``, such as {"processingTime": "5 minutes"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

_LAST_BATCH = "last_batch"
_MAX_FILE_AGE = "3650000d"


def file_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader for files of any age. Spark's default skips any a week behind the newest."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream of its existing and newly arriving files."""
    reader = file_reader(spark, files_per_batch).schema(spark.read.parquet(path).schema)
    if Folder(spark, path).is_file():
        # The file source rejects a single-file path, but accepts a glob that matches one file.
        parent, separator, name = path.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")
    return reader.parquet(path)


def stream_counters(warehouse: Warehouse, tech: int) -> dict[CounterFeed, DataFrame]:
    """Read each vendor's counter table for a technology as a stream."""
    feeds = (feed for feed in COUNTER_FEEDS if feed.tech == tech)
    return {
        feed: stream_table(warehouse.spark, warehouse.path(feed.table))
        for feed in feeds
    }


def publish_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, Transaction], None],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in one store transaction.

    The batch id is committed atomically with the tables. If the query stops between that commit
    and Spark's own checkpoint, the replayed batch leaves the tables unchanged.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, output)
        last_batch_id = store.snapshot().notes.get(_LAST_BATCH, -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise InputError(
                f"the checkpoint in {output} does not belong to the tables there"
            )
        if batch_id == last_batch_id:
            # Spark saves aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.update() as txn:
            process_batch(batch, txn)
            txn.notes[_LAST_BATCH] = batch_id

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
