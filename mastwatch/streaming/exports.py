"""Streaming ingestion of KPI exports from a landing area."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.streaming import StreamingQuery

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import stack_tables
from mastwatch.sources.deliveries import (
    FILE_COLUMNS,
    KPI_EXPORT,
    Delivery,
    delivery_from_text,
    empty_delivery,
    with_file_metadata,
    skipped_files,
)
from mastwatch.sources.exports import kpi_records, parse_kpi_exports
from mastwatch.sources.filesystem import Folder
from mastwatch.sources.records import rejected_lines
from mastwatch.sources.store import (
    Transaction,
    Snapshot,
    TableStore,
    repartition_for_write,
)
from mastwatch.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    file_reader,
    publish_batches,
)
from mastwatch.workspace import checkpoint, run_concurrently, staged


def start_export_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new export, exactly once, to the tables ``kpi``, ``quarantine`` and ``load_log``.

    Files must arrive atomically, for instance by a rename from ``.csv.tmp`` to ``.csv``. Empty and
    hidden files are quarantined at startup, or when the next file for the same day arrives.

    Raises:
        InputError: If a name in the landing area contains a colon.
    """
    root = Folder(spark, landing)
    store = TableStore(spark, output)

    def find_new_skipped_files(
        snapshot: Snapshot, days: list[date] | None
    ) -> DataFrame | None:
        skipped = skipped_files(snapshot.spark, landing, KPI_EXPORT, days)
        if skipped is None or "load_log" not in snapshot:
            return skipped
        new_files = checkpoint(
            skipped.join(snapshot.read("load_log"), "file_id", "left_anti")
        )
        return None if new_files.isEmpty() else new_files

    def load_batch(batch: DataFrame, txn: Transaction) -> None:
        delivery = delivery_from_text(batch, root.uri, KPI_EXPORT)
        _load(
            replace(delivery, skipped=find_new_skipped_files(txn, delivery.days)),
            txn,
            settings,
        )

    if (skipped := find_new_skipped_files(store.snapshot(), None)) is not None:
        with store.update() as txn:
            _load(
                replace(empty_delivery(spark, KPI_EXPORT), skipped=skipped),
                txn,
                settings,
            )
    reader = file_reader(spark, files_per_batch)
    raw_lines = reader.text(f"{root.path}/{KPI_EXPORT.pattern()}", lineSep="\n")
    return publish_batches(with_file_metadata(raw_lines), output, load_batch, trigger)


def _load(delivery: Delivery, txn: Transaction, settings: Settings) -> None:
    with staged(parse_kpi_exports(delivery, settings), "lines") as parsed:
        rejected = repartition_for_write(rejected_lines(parsed), "run_day")
        run_concurrently(
            txn.spark,
            lambda: txn.append("kpi", kpi_records(parsed, settings), ["run_day"]),
            lambda: txn.append("quarantine", rejected, ["run_day"]),
            lambda: txn.append("load_log", load_log(delivery.files(), parsed)),
        )


def read_load_log(snapshot: Snapshot) -> DataFrame:
    """Return the published ``load_log``, or an empty one if no export has been loaded yet."""
    if "load_log" in snapshot:
        return snapshot.read("load_log")
    empty = empty_delivery(snapshot.spark, KPI_EXPORT)
    return load_log(empty.files(), parse_kpi_exports(empty))


def load_log(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Summarize each file, even if empty: line counts by outcome, site count and time range."""
    lines = parsed.withColumn("outcome", coalesce("reason", lit("loaded")))
    loaded_filter = "FILTER (WHERE outcome = 'loaded')"
    return (
        stack_tables([files, lines])
        .groupBy(*FILE_COLUMNS)
        .agg(
            expr("count_if(outcome = 'loaded') AS loaded_rows"),
            expr("count_if(outcome = 'malformed') AS malformed_rows"),
            expr("count_if(outcome NOT IN ('loaded', 'malformed')) AS rejected_lines"),
            expr("count(DISTINCT IF(outcome = 'loaded', site, NULL)) AS site_count"),
            expr(f"min(kpi_time) {loaded_filter} AS first_time"),
            expr(f"max(kpi_time) {loaded_filter} AS last_time"),
        )
    )
