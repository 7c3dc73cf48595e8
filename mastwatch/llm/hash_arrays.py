"""Read-only lookup tables from 64-bit hashes to rows of counts, as memory-mapped sorted arrays.

A table is hash-partitioned into shards small enough to sort in one task, with a few shards per
file. Within a shard, a directory maps a hash's top bits to its bucket, so only the next 32 bits
need to be stored; the false positive rate is about one in 2 ** 28 lookups. Most rows of counts
are duplicates, so they are dictionary-encoded and each hash stores only a short code.
"""

from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles

from mastwatch.llm import arrays
from mastwatch.llm.shared_files import create_file

SHARDS_PER_FILE = 16

_BUCKET_BITS = 15


@dataclass(frozen=True)
class ShardLayout:
    """Storage layout of a table: shard ``s`` is at index ``s // files`` in file ``s % files``.

    If ``whole_hashes`` is set, all 64 bits of each hash are stored.
    """

    folder_uri: str
    name: str
    shards: int
    files: int
    columns: int
    whole_hashes: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) % self.shards

    def file_name(self, file: int) -> str:
        return f"{self.name}-{file:06d}.arrow"

    def tags(self, hashes: np.ndarray) -> np.ndarray:
        return (
            hashes
            if self.whole_hashes
            else (hashes >> 32 - _BUCKET_BITS).astype(np.uint32)
        )

    @property
    def is_mounted(self) -> bool:
        """Whether the files are on a mounted filesystem that workers can memory-map directly."""
        return urlparse(self.folder_uri).scheme == "file"

    def distribute(self, spark_context: SparkContext) -> None:
        """Distribute the files to every executor, unless they are already mounted there."""
        for file in () if self.is_mounted else range(self.files):
            spark_context.addFile(f"{self.folder_uri}/{self.file_name(file)}")

    def local_path(self, file: int) -> str:
        if self.is_mounted:
            return f"{unquote(urlparse(self.folder_uri).path)}/{self.file_name(file)}"
        return SparkFiles.get(self.file_name(file))


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _BUCKET_BITS).view(np.int64)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class ShardFileWriter:
    """Buffers one file's shards, added in ascending order, and writes the file on close."""

    def __init__(self, layout: ShardLayout, file: int) -> None:
        self._layout, self._file = layout, file
        shards_per_file = -(-layout.shards // layout.files)
        self._bucket_sizes = np.zeros((shards_per_file, 1 << _BUCKET_BITS), np.int64)
        self._row_counts = np.zeros(shards_per_file, np.int64)
        self._parts = {
            name: [np.zeros(0, np.uint8)] for name in ("tags", "codes", "rows")
        }

    def add(self, shard: int, hashes: np.ndarray, rows: np.ndarray) -> None:
        """Buffer a shard. ``hashes`` must be ascending and the counts in ``rows`` non-negative."""
        encoded = pa.array(arrays.hash_rows(rows)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_row_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_row_indices[codes] = np.arange(len(codes))
        shard_index = shard // self._layout.files
        self._bucket_sizes[shard_index] = np.bincount(
            _bucket_indices(hashes), minlength=1 << _BUCKET_BITS
        )
        self._row_counts[shard_index] = len(unique_row_indices)
        self._parts["tags"].append(self._layout.tags(hashes))
        self._parts["codes"].append(_downcast(codes))
        self._parts["rows"].append(_downcast(rows[unique_row_indices].ravel()))

    def close(self) -> None:
        content = {name: np.concatenate(parts) for name, parts in self._parts.items()}
        content["directory"] = _downcast(
            arrays.lengths_to_offsets(self._bucket_sizes.ravel())
        )
        content["first_rows"] = arrays.lengths_to_offsets(self._row_counts)
        batch = pa.record_batch(
            {
                name: arrays.to_list_array(data, [0, len(data)])
                for name, data in content.items()
            }
        )
        file_name = self._layout.file_name(self._file)
        with create_file(self._layout.folder_uri, file_name) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)


class MappedTable:
    """Lookup table backed by memory-mapped files, which all workers on a machine share."""

    def __init__(self, layout: ShardLayout) -> None:
        self._layout, self._files = layout, {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or a row of zeros if the hash is not found."""
        rows = np.zeros((len(hashes), self._layout.columns), np.int64)
        if not self._layout.shards:
            return rows
        shard_indices, files = np.divmod(
            self._layout.shard_of(hashes), self._layout.files
        )
        order = np.argsort(_downcast(files), kind="stable")
        for start, end in pairwise(arrays.run_offsets(files[order])):
            indices = order[start:end]
            found, values = self._search(
                int(files[indices[0]]), shard_indices[indices], hashes[indices]
            )
            rows[indices[found]] = values
        return rows

    def _map(self, file: int) -> dict[str, np.ndarray]:
        if file not in self._files:
            with pa.memory_map(self._layout.local_path(file)) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._files[file] = {
                name: batch[name].values.to_numpy() for name in batch.schema.names
            }
        return self._files[file]

    def _search(
        self, file: int, shard_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search all buckets at once. Return the matched hashes' indices and their rows."""
        content = self._map(file)
        query_tags = self._layout.tags(hashes)
        buckets = shard_indices << _BUCKET_BITS | _bucket_indices(hashes)
        tags = content["tags"]
        positions, ends = (
            content["directory"][buckets + n].astype(np.int64) for n in (0, 1)
        )
        non_empty = np.flatnonzero(positions < ends)
        positions = positions[non_empty]
        last = ends[non_empty] - 1
        query_tags = query_tags[non_empty]
        for bit in reversed(range(int((last - positions).max(initial=0)).bit_length())):
            probe = np.minimum(positions + (1 << bit), last)
            positions += (probe - positions) * (tags[probe] <= query_tags)
        is_match = tags[positions] == query_tags
        found = non_empty[is_match]
        codes = (
            content["first_rows"][shard_indices[found]]
            + content["codes"][positions[is_match]]
        )
        return found, content["rows"].reshape(-1, self._layout.columns)[codes]
