"""Bin packing of documents into as few fixed-length token sequences as possible.

Only documents longer than a sequence are split. Pieces are distributed round-robin across tasks,
regardless of source or duplicates. Each task packs one bounded pool at a time using best-fit
decreasing and local search, and carries its least-filled sequences over to the next pool.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from mastwatch.llm import arrays
from mastwatch.llm.bin_search import best_fit_decreasing, improve_packing
from mastwatch.llm.documents import select_id_and_text
from mastwatch.llm.runtime import map_batches
from mastwatch.llm.tokenizing import Vocabulary

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    pool_sequences: int = 2048,
    docs_per_task: int = 20_000,
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``), returning one row per document piece.

    ``piece`` is a 0-based index, ``start`` is the piece's token offset in the document, and
    ``ids`` holds its ``length`` tokens as little-endian 32-bit integers. ``sequence_id`` and
    ``offset`` give its output position; sequences are filled contiguously from 0. A document
    longer than ``capacity`` is split into full-length pieces, except that the first may be shorter.

    Null or empty text is encoded as just the end token. Every row is packed, including duplicates
    and rows with null ids. Ties between pieces of equal length are broken by hash. Empty input
    yields no rows. Other columns are ignored, regardless of name.
    """
    texts = select_id_and_text(docs)
    split = partial(_split_into_pieces, vocabulary=vocabulary, capacity=capacity)
    pieces = (
        map_batches(texts, split, _PIECE_SCHEMA)
        .repartition(max(1, -(-texts.count() // docs_per_task)))
        .sortWithinPartitions(xxhash64("doc_id", "piece", "ids"))
    )
    pack = partial(
        _pack_batches,
        dtype=vocabulary.dtype,
        capacity=capacity,
        pool_sequences=pool_sequences,
    )
    return map_batches(
        pieces, pack, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``lengths`` for an attention mask."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate(parts["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        parts["doc_id"].alias("doc_ids"),
        parts["length"].alias("lengths"),
        token_ids.alias("ids"),
    )


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, offsets in vocabulary.encode(batches):
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_idx = arrays.parent_indices(arrays.lengths_to_offsets(piece_counts))
        piece_idx = arrays.ranges(np.zeros_like(piece_counts), piece_counts)
        bounds = np.append(
            0, offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": bounds[:-1] - offsets[doc_idx],
                "length": np.diff(bounds),
                "ids": arrays.to_binary_array(ids, bounds),
            }
        )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], dtype: str, capacity: int, pool_sequences: int
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool, sequences in _iter_packed_pools(batches, capacity, pool_sequences):
        packed = pool.take(np.concatenate(sequences))
        row_offsets = arrays.lengths_to_offsets([len(rows) for rows in sequences])
        sequence_idx = arrays.parent_indices(row_offsets)
        ids, offsets = arrays.from_binary_array(packed["ids"], dtype)
        yield (
            packed.drop_columns("ids")
            .append_column("ids", arrays.to_binary_array(ids.astype("<u4"), offsets))
            .append_column("sequence_id", pa.array(next_id + sequence_idx))
            .append_column(
                "offset", pa.array(offsets[:-1] - offsets[row_offsets[sequence_idx]])
            )
        )
        next_id += len(sequences)


def _iter_packed_pools(
    batches: Iterable[pa.RecordBatch], capacity: int, pool_sequences: int
) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """Yield each pool of pieces with the row indices of its completed sequences."""
    buffer = []
    buffered_tokens = 0
    pool_tokens = capacity * pool_sequences
    for batch in batches:
        lengths = batch["length"].to_numpy()
        for rows in arrays.slice_by_cost(lengths, pool_tokens // 4):
            if buffered_tokens >= pool_tokens:
                pool = pa.concat_batches(buffer)
                sequences = _assign_to_sequences(pool["length"].to_pylist(), capacity)
                num_completed = len(sequences) - pool_sequences // 32
                yield pool, sequences[:num_completed]
                carryover = pa.array(
                    [row for seq in sequences[num_completed:] for row in seq],
                    pa.int64(),
                )
                buffer = [pool.take(carryover)]
                buffered_tokens = buffer[0]["length"].to_numpy().sum()
            buffer.append(batch[rows])
            buffered_tokens += lengths[rows].sum()
    if buffer:
        pool = pa.concat_batches(buffer)
        yield pool, _assign_to_sequences(pool["length"].to_pylist(), capacity)


def _assign_to_sequences(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bin-pack the pieces and return each sequence's row indices, fullest sequence first."""
    rows_by_length = defaultdict(list)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    bins = sorted(
        improve_packing(best_fit_decreasing(lengths, capacity), capacity),
        key=sum,
        reverse=True,
    )
    return [[rows_by_length[length].pop() for length in sizes] for sizes in bins]
