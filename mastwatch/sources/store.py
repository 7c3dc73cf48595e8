"""A directory-backed table store with atomic multi-table commits.

Spark writes every change to new ``<table>/version=<id>/`` directories. A small manifest listing
the current directories is written last, and readers use the latest manifest. An interrupted job
therefore exposes no partial writes, and a job can read the table it overwrites. The store never
deletes data; :meth:`TableStore.superseded_folders` lists what a retention job may remove.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mastwatch.functions.compose import create_empty_df
from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError
from mastwatch.workspace import new_shared_path

_PARQUET = {"format": "parquet"}


class Snapshot:
    """A point-in-time view of a store's tables and the job metadata in ``notes``."""

    def __init__(
        self, spark: SparkSession, root: Folder, manifest: Mapping[str, Any]
    ) -> None:
        self.spark = spark
        self.number: int = manifest.get("number", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self._root = root

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def folders(self, table: str) -> list[str]:
        """Return the table's data directories, for tools that read the files directly."""
        if table not in self:
            raise InputError(f"{self._root.path} holds no published table {table!r}")
        return [
            f"{self._root.path}/{table}/{folder}"
            for folder in self.tables[table]["folders"]
        ]

    def partitions(self, table: str) -> list[str]:
        """Return the distinct values of the table's first partition column, as strings."""
        folders = self.folders(table) if table in self else []
        return sorted({_partition_value(folder) for folder in folders})

    def read(self, table: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given values of its first partition column."""
        folders = self.folders(table)
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _partition_value(folder) in partition_values
            ]
        return self._load(table, folders)

    def _load(self, table: str, folders: list[str]) -> DataFrame:
        entry = self.tables[table]
        schema = StructType.fromJson(entry["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        base_path = f"{self._root.path}/{table}"
        df = self.spark.read.load(
            folders, schema=schema, basePath=base_path, **entry["options"]
        )
        return df.selectExpr(
            *("`" + name.replace("`", "``") + "`" for name in schema.names)
        )


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which are hidden from others until commit."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        partitions: Iterable[object] | None = None,
        options: Mapping[str, str] = _PARQUET,
    ) -> None:
        """Overwrite the table, or only the given values of its first partition column."""
        retained_folders = []
        if partitions is not None:
            replaced = set(map(str, partitions))
            retained_folders = [
                f for f in self._listed(table) if _partition_value(f) not in replaced
            ]
        self._write(table, df, partition_by, retained_folders, options)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to the table, creating it if needed, and return the new rows as stored."""
        existing_folders = self._listed(table)
        self._write(table, df, partition_by, existing_folders, _PARQUET)
        return self._load(table, self.folders(table)[len(existing_folders) :])

    def _listed(self, table: str) -> list[str]:
        return self.tables[table]["folders"] if table in self else []

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        retained_folders: list[str],
        options: Mapping[str, str],
    ) -> None:
        version = f"version=v{self.number + 1}-{uuid.uuid4().hex[:12]}"
        target = f"{self._root.path}/{table}/{version}"
        df.write.partitionBy(*partition_by).save(target, **options)
        new_folders = [version]
        if partition_by:
            names = self._root.names(f"{table}/{version}/{partition_by[0]}=*")
            new_folders = [f"{version}/{name}" for name in names]
        schema = df.schema.jsonValue()
        if retained_folders:
            old_fields = self.tables[table]["schema"]["fields"]
            schema["fields"] += [
                field for field in old_fields if field["name"] not in df.columns
            ]
        self.tables[table] = {
            "schema": schema,
            "partition_by": list(partition_by),
            "options": dict(options),
            "folders": retained_folders + new_folders,
        }


class TableStore:
    """The published tables under one root directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        self.path = self._root.path

    def _manifest(self) -> dict[str, Any]:
        """Load the latest manifest using exponential search, which relies on gapless numbering."""
        latest, step = 0, 1
        while step:
            if self._root.exists(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            json.loads(self._root.read_text(_manifest_name(latest))) if latest else {}
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, for consistent reads across tables."""
        return Snapshot(self.spark, self._root, self._manifest())

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        txn = Transaction(self.spark, self._root, self._manifest())
        yield txn
        manifest_number = txn.number + 1
        manifest = {"number": manifest_number, "notes": txn.notes, "tables": txn.tables}
        self._root.create_text(_manifest_name(manifest_number), json.dumps(manifest))

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return the stored result."""
        with self.update() as txn:
            txn.replace(table, df, partition_by)
        return txn.read(table)

    def compact(self, table: str) -> None:
        """Compact the small files left by repeated appends without changing the table's rows."""
        with self.update() as txn:
            df, entry = txn.read(table), txn.tables[table]
            columns = entry["partition_by"]
            txn.replace(
                table,
                repartition_for_write(df, *columns),
                columns,
                options=entry["options"],
            )

    def superseded_folders(self) -> list[str]:
        """Return the version directories that the latest manifest does not reference.

        Call only while no job is writing, since uncommitted directories are also listed.
        """
        snapshot = self.snapshot()
        superseded = []
        for table, entry in snapshot.tables.items():
            referenced = {folder.partition("/")[0] for folder in entry["folders"]}
            versions = self._root.names(f"{table}/version=*")
            superseded += [
                f"{self.path}/{table}/{name}"
                for name in versions
                if name not in referenced
            ]
        return superseded


def scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store in the shared directory for temporary results."""
    return TableStore(spark, new_shared_path(spark, label))


def repartition_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance rows so that each partition, however large, is written as few, even-sized files."""
    return df.hint("rebalance", *partition_by)


def _manifest_name(number: int) -> str:
    return f"_manifests/{number:012d}.json"


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
