"""Read delivered CSV files as numbered lines, each joined to its file's header.

The landing area has one directory per day::

    20240227/*.csv              KPI exports: a banner, a header, data lines
    20240227/counters/**.csv    counter exports, with the same layout
    20240227/unsync/**.csv      unsync sheets: a header, data lines

Files are split into blocks and read in parallel. No file has to fit in one task and headers are
never collected to the driver, so there is no limit on file size or on the number of layouts.
"""

import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    split,
    try_to_timestamp,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mastwatch.days import list_days
from mastwatch.functions.compose import (
    create_literal_df,
    create_empty_df,
    stack_tables,
    with_columns_once,
)
from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError
from mastwatch.workspace import materialize

FILE_COLUMNS = ("file_id", "run_day", "file_name")

_LINE_SCHEMA = (
    "file_id bigint, run_day date, file_name string, line_no bigint, line_text string"
)
_DAY_GLOB = "[0-9]" * 8
_BLOCK_KEYS = ["_path", "_block", "_block_bytes"]
_BYTE_ORDER_MARK = "\ufeff"
_MIN_PARTITIONS = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class FileKind:
    """A kind of delivered file.

    Attributes:
        label: Display name used in error messages.
        subfolder: Subdirectory within the date directory, or ``None`` for the top level.
        header_line: 1-based line number of the header.
        required: Whether at least one file of this kind must exist.
    """

    label: str
    subfolder: str | None
    header_line: int
    required: bool = False

    def includes(self, file_name: Column) -> Column:
        """Return whether a path relative to the date directory matches this file kind."""
        if self.subfolder is None:
            return file_name.endswith(".csv") & ~file_name.contains("/")
        return file_name.endswith(".csv") & file_name.startswith(f"{self.subfolder}/")

    def pattern(self, days: Iterable[date] | None = None) -> str:
        """Return the input glob for this file kind, relative to the landing area."""
        day_glob = (
            _DAY_GLOB
            if days is None
            else "{" + ",".join(f"{d:%Y%m%d}" for d in days) + "}"
        )
        return f"{day_glob}/{self.subfolder or '[^._]*.csv'}"


KPI_EXPORT = FileKind("KPI export", None, header_line=2, required=True)
COUNTER_EXPORT = FileKind("counter export", "counters", header_line=2)
UNSYNC_SHEET = FileKind("unsync sheet", "unsync", header_line=1)


@dataclass(frozen=True)
class Delivery:
    """Files of one kind, represented as a large table of raw lines and a small metadata table.

    Attributes:
        kind: The file kind.
        text: One row per line: the join key, ``_position`` and ``line_text``.
        parts: One row per join key (a file or file block): the file columns, ``header_text``,
            ``delivered_at`` if known, the ``_first`` and ``_last`` positions, and the ``_shift``
            offset that converts a position to a line number.
        key: The join key columns for ``text`` and ``parts``.
        skipped: Files that were skipped entirely, if any, each with its ``reason``.
    """

    kind: FileKind
    text: DataFrame
    parts: DataFrame
    key: list[str]
    skipped: DataFrame | None = None

    @cached_property
    def days(self) -> list[date]:
        """The days with at least one file."""
        return list_days(self._own(self._all_parts()))

    def files(self) -> DataFrame:
        """Return one row per file with its ``header_text``, including files with no data lines."""
        return (
            self._own(self._all_parts()).select(*FILE_COLUMNS, "header_text").distinct()
        )

    def data_lines(
        self, header_columns: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Return non-empty lines after the header, with columns derived once from ``header_text``.

        A line outside every range in ``parts`` fails the job instead of being silently dropped.
        """
        in_range = col("_position").between(col("_first"), col("_last"))
        error = raise_error(
            "the files, or the way they are split, changed while being read"
        )
        line_no = when(in_range, col("_position") + col("_shift")).otherwise(error)
        joined_df = self.text.join(
            self.parts.withColumns(header_columns or {}), self.key, "left"
        )
        # Project the joined columns with the range check, so no filter on them is pushed below it.
        columns = {"line_no": line_no} | {
            c: col(c) for c in FILE_COLUMNS if c not in self.key
        }
        return (
            self._own(with_columns_once(joined_df, columns))
            .filter((col("line_no") > self.kind.header_line) & (col("line_text") != ""))
            .select(
                *FILE_COLUMNS,
                "delivered_at",
                "line_no",
                "line_text",
                *(header_columns or ()),
            )
        )

    def _all_parts(self) -> DataFrame:
        return (
            self.parts
            if self.skipped is None
            else stack_tables([self.parts, self.skipped])
        )

    def _own(self, rows: DataFrame) -> DataFrame:
        return rows.filter(
            col("run_day").isNotNull() & self.kind.includes(col("file_name"))
        )


def delivery_from_lines(lines_df: DataFrame, kind: FileKind) -> Delivery:
    """Build a delivery for one file kind from a DataFrame of already numbered lines.

    A byte order mark at the start of a file is stripped, as it is when reading a real file.
    """
    lines_df = lines_df.filter(kind.includes(col("file_name")))
    line = col("line_text")
    if kind.header_line == 1:
        line = regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}", "")
    header = when(col("line_no") == kind.header_line, line).alias("header_text")
    files_df = (
        lines_df.groupBy(*FILE_COLUMNS, header)
        .agg(F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.max("header_text").alias("header_text"),
        )
        .withColumns(
            {"_shift": lit(0), "delivered_at": lit(None).cast("timestamp_ntz")}
        )
    )
    text_df = lines_df.withColumnRenamed("line_no", "_position")
    return Delivery(kind, text_df, materialize(files_df, "files"), list(FILE_COLUMNS))


def empty_delivery(spark: SparkSession, kind: FileKind) -> Delivery:
    """Return a delivery with no files. Loaders turn it into empty tables with the usual schema."""
    return delivery_from_lines(
        create_empty_df(spark, StructType.fromDDL(_LINE_SCHEMA)), kind
    )


def read_delivery(
    spark: SparkSession,
    landing: str,
    kind: FileKind,
    days: Iterable[date] | None = None,
) -> Delivery:
    """Read files of one kind from the landing area, optionally restricted to ``days``.

    Raises:
        InputError: If the kind is required and no file is found, or a name contains a colon.
    """
    days = None if days is None else list(days)
    root = Folder(spark, landing)
    pattern = kind.pattern(days)
    skipped_df = skipped_files(spark, landing, kind, days)
    if root.contains(pattern):
        options = {
            "lineSep": "\n",
            "pathGlobFilter": "*.csv",
            "recursiveFileLookup": True,
        }
        raw_df = spark.read.text(f"{root.path}/{pattern}", **options)
        delivery = delivery_from_text(with_file_metadata(raw_df), root.uri, kind)
    else:
        delivery = empty_delivery(spark, kind)
    delivery = replace(delivery, skipped=skipped_df)
    if kind.required and not delivery.days:
        raise InputError(f"there is no {kind.label} in {root.path}/{pattern}")
    return delivery


def skipped_files(
    spark: SparkSession,
    landing: str,
    kind: FileKind,
    days: Iterable[date] | None = None,
) -> DataFrame | None:
    """Return the files of one kind that Spark silently skips, or ``None`` if there are none.

    The ``reason`` is ``hidden_name`` if a path segment starts with ``.`` or ``_``, and
    ``empty_file`` otherwise.

    Raises:
        InputError: If a name contains a colon, which breaks Hadoop globbing in that directory.
    """
    root, skipped = Folder(spark, landing), []
    prefix = f"{kind.subfolder}/" if kind.subfolder else ""
    for folder in (
        root.names(_DAY_GLOB) if days is None else sorted({f"{d:%Y%m%d}" for d in days})
    ):
        if not root.exists(f"{folder}/{prefix}"):
            continue
        for name, size in root.entries(f"{folder}/{prefix}", recursive=bool(prefix)):
            if ":" in name:
                raise InputError(
                    f"rename {root.path}/{folder}/{prefix}{name}: it has a colon"
                )
            hidden = re.search("(^|/)[._]", name)
            if name.endswith(".csv") and size is not None and (hidden or size == 0):
                skipped.append(
                    (folder, prefix + name, "hidden_name" if hidden else "empty_file")
                )
    if not skipped:
        return None
    files_df = create_literal_df(
        spark, skipped, "run_day string, file_name string, reason string"
    )
    dated_df = files_df.withColumn("run_day", _folder_day(col("run_day"))).dropna()
    return dated_df.withColumn("file_id", _file_id())


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits deterministic within the context, even if the executor count changes.

    A delivery's text is scanned twice, and by default splits depend on the number of active cores.
    """
    was_unset = spark.conf.get(_MIN_PARTITIONS, None) is None
    if was_unset:
        spark.conf.set(_MIN_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_MIN_PARTITIONS)


def with_file_metadata(raw_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text scan with their file and block metadata."""
    return raw_df.selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _block",
        "_metadata.file_block_length AS _block_bytes",
        "_metadata.file_modification_time AS _written",
        "IF(endswith(value, char(13)), left(value, length(value) - 1), value) AS line_text",
    )


def delivery_from_text(
    lines_df: DataFrame, landing_uri: str, kind: FileKind
) -> Delivery:
    """Number the lines from :func:`with_file_metadata` and extract file headers in one pass.

    Positions are consecutive within a block, so a line number is the line's offset in its block
    plus the line counts of the preceding blocks. Only each block's line count and first two lines
    are shuffled. ``delivered_at`` is the file's modification time in the session time zone.
    """
    text_df = lines_df.withColumn("_position", monotonically_increasing_id())
    # The lowest even and lowest odd positions identify a block's first two lines.
    head_exprs = [
        f"min_by(line_text, IF(_position % 2 = {parity}, _position, NULL))"
        for parity in (0, 1)
    ]
    blocks_df = text_df.groupBy(*_BLOCK_KEYS).agg(
        count("*").alias("size"),
        F.min("_position").alias("_first"),
        F.max("_position").alias("_last"),
        array(*map(expr, head_exprs)).alias("openers"),
        # Including collect_set makes Spark use hash aggregation instead of sort aggregation.
        collect_set("_written")[0].cast("timestamp_ntz").alias("delivered_at"),
    )

    file_window = Window.partitionBy("_path")
    lines_before = F.sum("size").over(file_window.orderBy("_block")) - col("size")
    header_position = kind.header_line - col("_shift")
    has_header = header_position.between(col("_first"), col("_last"))
    header = when(has_header, get("openers", (header_position % 2).cast("int")))
    parts_df = (
        blocks_df.withColumn("_shift", lines_before + 1 - col("_first"))
        .withColumn("header_text", F.max(header).over(file_window))
        .transform(with_columns_once, _day_and_name(col("_path"), landing_uri))
        .withColumn("file_id", _file_id())
        .drop("size", "openers")
    )
    return Delivery(kind, text_df, materialize(parts_df, "blocks"), _BLOCK_KEYS)


def _file_id() -> Column:
    """Hash a file's day and name into an ID that is stable across runs."""
    return xxhash64("run_day", "file_name")


def _folder_day(name: Column) -> Column:
    return try_to_timestamp(name, lit("yyyyMMdd")).cast("date")


def _day_and_name(uri: Column, landing_uri: str) -> dict[str, Column]:
    """Parse a file URI into its run day and its path relative to the date directory."""
    depth = len([segment for segment in landing_uri.split("/") if segment])
    segments = split(url_decode(F.replace(uri, lit("+"), lit("%2B"))), "/+")
    return {
        "run_day": _folder_day(segments[depth]),
        "file_name": array_join(F.slice(segments, depth + 2, F.size(segments)), "/"),
    }
