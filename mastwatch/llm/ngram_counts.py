"""Word and n-gram counts for a corpus, stored as sorted hash arrays.

Counts are pre-aggregated in each task, then shuffled by the hash of the full n-gram, so frequent
words or contexts do not skew the shards. Rows are shuffled as compressed payloads (the ``parcel``
column), one per chunk and shard. The highest order is counted first; each order emits the
statistics that Kneser-Ney smoothing needs at the next lower order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from mastwatch.llm import arrays
from mastwatch.llm.hash_arrays import ShardFileWriter, ShardLayout, MappedTable
from mastwatch.llm.runtime import map_batches
from mastwatch.llm.texts import text_chunks, hash_words

CHUNK_BYTES = 4_000_000

# Value columns: the n-gram's count, the total count of n-grams that have it as their context, and
# how many of those have a count of 1, 2, and 3 or more. Below the highest order, counts are
# continuation counts (the number of distinct preceding words).
COUNT = 0
FOLLOWERS = 1
FOLLOWER_KINDS = slice(2, 5)
NUM_VALUE_COLUMNS = 5

_START_ID, _FIRST_WORD_ID = 1, 2
_ID_BITS = 38
_END_HASH = np.uint64(0)
_PACKED_DDL = "shard bigint, planes binary, parcel binary, tally array<bigint>"
_PACKED_SCHEMA = pa.schema(
    {
        "shard": "int64",
        "planes": "binary",
        "parcel": "binary",
        "tally": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Tokens:
    """Texts encoded as word ids (0 if out of vocabulary), with start padding and an end token.

    ``places`` holds the indices of the non-padding tokens in ``ids``. ``uses`` (corpus
    frequencies) and ``offsets`` (text boundaries) refer to the tokens without padding.
    """

    ids: np.ndarray
    places: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: MappedTable, order: int) -> "Tokens":
        hashes, offsets = _token_hashes(texts)
        encoded = pa.array(hashes).dictionary_encode()
        counts, word_ids = vocabulary.lookup(encoded.dictionary.to_numpy()).T
        positions = np.arange(len(hashes)) + (arrays.parent_indices(offsets) + 1) * (
            order - 1
        )
        ids = np.full(len(hashes) + len(texts) * (order - 1), _START_ID)
        ids[positions] = word_ids[encoded.indices]
        return cls(ids, positions, counts[encoded.indices], offsets)


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(texts, lower=True)
    return np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))


def count_words(texts: DataFrame) -> DataFrame:
    """Return the hash (``word``) and frequency (``uses``) of each distinct token."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            hashes, counts = np.unique(
                _token_hashes(chunk["text"])[0], return_counts=True
            )
            yield pa.record_batch({"word": hashes.view(np.int64), "uses": counts})

    partial_counts = map_batches(texts, count_partition, "word bigint, uses bigint")
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def write_vocabulary(word_counts: DataFrame, layout: ShardLayout) -> None:
    """Write each word's frequency and id. Frequent words get small ids to reduce payload size."""

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardFileWriter(layout, TaskContext.get().partitionId())
        for shard, rows in _iter_shards(batches):
            hashes = rows["word"].to_numpy().view(np.uint64)
            order = np.argsort(hashes)
            counts = rows["uses"].to_numpy()[order]
            rank = np.argsort(np.argsort(-counts, kind="stable"))
            ids = _FIRST_WORD_ID + rank * layout.shards + shard
            writer.add(shard, hashes[order], np.column_stack([counts, ids]))
        writer.close()
        yield pa.record_batch({"written": [True]})

    sharded = word_counts.withColumn("shard", pmod("word", lit(layout.shards)))
    map_batches(
        _partition_by_file(sharded, layout), write_partition, "written boolean"
    ).count()


def count_highest_order_ngrams(
    texts: DataFrame, vocabulary: ShardLayout, layout: ShardLayout, order: int
) -> DataFrame:
    """Count n-grams of length ``order`` and return them as payloads sharded by ``layout``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_table = MappedTable(vocabulary)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            tokens = Tokens.of(chunk["text"], vocab_table, order)
            rows = np.ones((len(tokens.places), order + 1), np.int64)
            for column in range(order):
                rows[:, column] = tokens.ids[tokens.places - (order - 1 - column)]
            yield _pack_by_shard(rows, order, layout)

    return map_batches(texts, count_partition, _PACKED_DDL)


def write_ngram_table(
    payloads: DataFrame, order: int, layout: ShardLayout, shorter: ShardLayout | None
) -> DataFrame:
    """Aggregate payloads into an n-gram table. Files are written only when an action runs.

    The result contains payloads for the next lower-order table (``shorter``) and one ``tally``
    per file: the total count, then the number of n-grams with a count of 1, 2, 3, 4, and 5 or more.
    """
    write_partition = partial(
        _write_ngram_partition, order=order, layout=layout, shorter=shorter
    )
    return map_batches(
        _partition_by_file(payloads.filter("tally IS NULL"), layout),
        write_partition,
        _PACKED_DDL,
    )


def _partition_by_file(df: DataFrame, layout: ShardLayout) -> DataFrame:
    """Repartition so that partition ids match file ids, and sort each partition by shard."""
    file_id = (col("shard") % layout.files).cast("int")
    return df.repartitionById(layout.files, file_id).sortWithinPartitions("shard")


def _iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch, offsets in arrays.rebatch_by_group(batches, ["shard"]):
        for start, end in pairwise(offsets):
            yield batch["shard"][start].as_py(), batch[start:end]


def _write_ngram_partition(
    batches: Iterable[pa.RecordBatch],
    order: int,
    layout: ShardLayout,
    shorter: ShardLayout | None,
) -> Iterator[pa.RecordBatch]:
    writer = ShardFileWriter(layout, TaskContext.get().partitionId())
    count_stats = np.zeros(6, np.int64)
    for shard, payloads in _iter_shards(batches):
        hashes, rows = _sum_by_ngram(
            _unpack_rows(payloads, order + layout.columns), order
        )
        writer.add(shard, hashes, rows[:, order:])
        observed = rows[rows[:, order + COUNT] > 0]
        ngrams = observed[:, :order]
        counts = observed[:, order + COUNT]
        count_stats += np.bincount(counts.clip(max=5), minlength=6)
        count_stats[0] += counts.sum()
        if shorter is not None:
            yield _pack_by_shard(_as_continuations(ngrams), order - 1, shorter)
            yield _pack_by_shard(_as_contexts(ngrams, counts), order - 1, shorter)
    writer.close()
    yield pa.RecordBatch.from_pylist([{"tally": count_stats}], _PACKED_SCHEMA)


def _as_continuations(ngrams: np.ndarray) -> np.ndarray:
    """Map each n-gram to a row that adds 1 to the continuation count of its suffix."""
    values = np.zeros((len(ngrams), NUM_VALUE_COLUMNS), np.int8)
    values[:, COUNT] = 1
    return np.hstack([ngrams[:, 1:], values])


def _as_contexts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Map each n-gram to a row that adds its count to the context statistics of its prefix."""
    count_buckets = counts == 1, counts == 2, counts > 2
    return np.column_stack(
        [ngrams[:, :-1], np.zeros_like(counts), counts, *count_buckets]
    )


def _sum_by_ngram(rows: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Group by the first ``order`` columns and sum. Return hashes and rows, sorted by hash."""
    hashes = arrays.hash_rows(rows[:, :order])
    by_hash = np.argsort(hashes)
    hashes = hashes[by_hash]
    group_starts = arrays.run_offsets(hashes)[:-1]
    summed = rows.take(by_hash[group_starts], axis=0)
    for column in range(order, rows.shape[1]):
        summed[:, column] = np.add.reduceat(rows[:, column].take(by_hash), group_starts)
    return hashes[group_starts], summed


def _pack_by_shard(rows: np.ndarray, order: int, layout: ShardLayout) -> pa.RecordBatch:
    """Aggregate rows by n-gram and serialize them into one compressed payload per shard.

    Rows are sorted by first word id, which is delta-encoded, then transposed into byte planes,
    omitting planes that are all zero. This compresses to about four bytes per row.
    """
    hashes, rows = _sum_by_ngram(rows, order)
    shards = layout.shard_of(hashes)
    by_shard = np.argsort(shards << _ID_BITS | rows[:, 0])
    offsets = arrays.run_offsets(shards[by_shard])
    rows = rows.take(by_shard, axis=0)
    deltas = np.diff(rows[:, 0], prepend=0)
    deltas[offsets[:-1]] = rows[offsets[:-1], 0]
    rows[:, 0] = deltas
    planes = np.flatnonzero(np.bitwise_or.reduce(rows, axis=0).view(np.uint8)).astype(
        np.uint8
    )
    content = rows.view(np.uint8)[:, planes].T
    compressor = zstandard.ZstdCompressor(1)
    payloads = [
        compressor.compress(content[:, start:end].tobytes())
        for start, end in pairwise(offsets)
    ]
    columns = [
        shards[by_shard[offsets[:-1]]],
        [planes.tobytes()] * len(payloads),
        payloads,
    ]
    return pa.record_batch([*columns, [None] * len(payloads)], schema=_PACKED_SCHEMA)


def _unpack_rows(payloads: pa.RecordBatch, num_columns: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    by_planes = {}
    for planes, payload in zip(
        payloads["planes"].to_pylist(), payloads["parcel"].to_pylist()
    ):
        content = np.frombuffer(decompressor.decompress(payload), np.uint8)
        by_planes.setdefault(planes, []).append(content.reshape(len(planes), -1))
    contents = [np.hstack(parts) for parts in by_planes.values()]
    offsets = arrays.lengths_to_offsets([content.shape[1] for content in contents])
    rows = np.zeros((offsets[-1], num_columns), np.int64)
    for planes, content, (start, end) in zip(by_planes, contents, pairwise(offsets)):
        rows.view(np.uint8)[start:end, list(planes)] = content.T
    sizes = [part.shape[1] for parts in by_planes.values() for part in parts]
    prefix_sums = arrays.lengths_to_offsets(rows[:, 0])
    rows[:, 0] = prefix_sums[1:] - np.repeat(
        prefix_sums[arrays.lengths_to_offsets(sizes)[:-1]], sizes
    )
    return rows
