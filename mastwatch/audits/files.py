"""Pre-ingestion checks for KPI export files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    nullif,
    row_number,
    sha2,
    size,
    substring,
    when,
)

from mastwatch.algorithms.joins import forget_partitioning, join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.csv_fields import split_fields
from mastwatch.sources.deliveries import FILE_COLUMNS, Delivery
from mastwatch.sources.exports import kpi_layout
from mastwatch.workspace import checkpoint

_FILE_KEYS = list(FILE_COLUMNS)
_HASH_PARTS = 4
_HEX_DIGITS_PER_PART = 15


def audit_files(
    delivery: Delivery, settings: Settings = DEFAULTS, lines_per_chunk: int = 100_000
) -> DataFrame:
    """Report each export's schema drift, data line count and the file it duplicates, if any."""
    header = col("header")
    kpi_headers = [kpi.header for kpi in settings.kpis]
    header_ok = kpi_layout(settings).fits(header)
    missing_kpis = array_except(lit(kpi_headers), header)
    extra_columns = array_except(header, lit(["Time", "SITE", *kpi_headers]))

    lines = forget_partitioning(delivery.data_lines(), "file_id")
    fingerprints = checkpoint(_compute_fingerprints(lines, lines_per_chunk))
    originals = fingerprints.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    return (
        delivery.files()
        .join(
            join_hot_keys(fingerprints, originals, ["fingerprint"]), _FILE_KEYS, "left"
        )
        .withColumn("header", split_fields(col("header_text")))
        .select(
            *_FILE_KEYS,
            header_ok.alias("header_ok"),
            when(header_ok, size(missing_kpis)).alias("absent_kpis"),
            when(header_ok, size(extra_columns)).alias("extra_columns"),
            coalesce("data_lines", lit(0)).alias("data_lines"),
            nullif("original", "file_id").alias("copy_of"),
        )
    )


def _compute_fingerprints(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Compute each file's ``data_lines`` count and an order-sensitive 240-bit ``fingerprint``.

    The fingerprint sums the SHA-256 hashes of each line's text and position among the data lines.
    Sums support partial aggregation, and positions are computed per chunk, so files of any size
    are processed in parallel.
    """
    chunk_keys = [*_FILE_KEYS, "stretch"]
    lines = lines.withColumn("stretch", expr(f"line_no div {lines_per_chunk}"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_FILE_KEYS).orderBy("stretch")
    )
    offset = (cumulative_count - col("count")).alias("start")
    chunk_offsets = lines.groupBy(*chunk_keys).count().select(*chunk_keys, offset)
    pos = col("start") + row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("line_no")
    )

    width = _HEX_DIGITS_PER_PART
    parts = (
        conv(substring("hash", 1 + i * width, width), 16, 10)
        for i in range(_HASH_PARTS)
    )
    return (
        lines.join(chunk_offsets, chunk_keys)
        .withColumn("hash", sha2(concat_ws(":", pos, "line_text"), 256))
        .groupBy(*_FILE_KEYS)
        .agg(
            count("*").alias("data_lines"),
            array(*(F.sum(part.cast("decimal(28, 0)")) for part in parts)).alias(
                "fingerprint"
            ),
        )
    )
