"""Read and write a tokenized corpus in a compact binary format.

Each token id is replaced by its frequency rank in the corpus, so the 256 most frequent tokens take
one byte. The ranks are encoded with :mod:`mastwatch.llm.stream_vbyte`.

All integers are little-endian. The output folder contains:

``ranks.bin``
    The token id of each rank, 32 bits each.
``*.tokens``
    The documents, in ascending id order when the files are sorted by name. A file is a sequence of
    blocks. A block has the magic bytes ``TOK1``; its document, token and data byte counts, and a
    CRC-32 of the body (32, 64, 64 and 32 bits); for each document an id and a token count (64
    bits each) and a byte that is 1 if the id is null; the control bytes; and the data bytes.
``index``
    Parquet, written last: each block's ``file``, ``position`` and ``size`` in bytes, and its
    global token offset as ``start``.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    xxhash64,
)

from mastwatch.llm import arrays, stream_vbyte
from mastwatch.llm.documents import select_id_and_text
from mastwatch.llm.runtime import keep, keep_briefly, map_batches, add_running_total
from mastwatch.llm.shared_files import create_file, read_file
from mastwatch.llm.tokenizing import Vocabulary
from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError

BLOCKS_PER_TASK = 32

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIQQI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_RANKS_FILE = "ranks.bin"


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, block_tokens: int = 1 << 20
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) into a folder, which must be new or empty.

    A null or empty text is encoded as just the end-of-document token. A text longer than
    ``block_tokens`` gets its own block. Null ids sort last, ties on id are broken by a hash of the
    text, and duplicate rows are preserved. Empty input produces a folder with no documents. All
    other columns are ignored, regardless of name.
    """
    target = Folder(docs.sparkSession, folder)
    if target.contains("*"):
        raise InputError(f"{folder} is not empty")
    ordered = select_id_and_text(docs).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    )
    tokenized = map_batches(
        ordered.withColumn("place", monotonically_increasing_id()),
        partial(_tokenize, vocabulary=vocabulary),
        "doc_id bigint, place bigint, ids binary",
    )
    with keep_briefly(tokenized, "token-ids") as tokens:
        with create_file(target.uri, _RANKS_FILE) as stream:
            stream.write(_ids_by_frequency(tokens, vocabulary))
        write = partial(
            _write, uri=target.uri, dtype=vocabulary.dtype, block_tokens=block_tokens
        )
        schema = "file string, position bigint, size bigint, n_tokens bigint"
        blocks = keep(map_batches(tokens, write, schema), "token-blocks")
    index = add_running_total(blocks, ["file", "position"], col("n_tokens"), "start")
    index.write.parquet(f"{target.path}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` are little-endian 32-bit
    integers. Reading a corrupt block raises an error.
    """
    source = Folder(spark, folder)
    index = spark.read.parquet(f"{source.path}/index")
    n_tasks = max(
        spark.sparkContext.defaultParallelism, index.count() // BLOCKS_PER_TASK
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        index.repartition(n_tasks), partial(_read_blocks, uri=source.uri), schema
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for chunk, ids, offsets in vocabulary.encode(batches):
        yield chunk.drop_columns("text").append_column(
            "ids", arrays.to_binary_array(ids, offsets)
        )


def _ids_by_frequency(tokens: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, breaking ties by ascending id."""

    def count_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary.size, np.int64)
        for batch in batches:
            ids, _ = arrays.from_binary_array(batch["ids"], vocabulary.dtype)
            for chunk in np.array_split(ids, 1 + (len(ids) >> 20)):
                counts += np.bincount(chunk, minlength=vocabulary.size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = map_batches(
        tokens.select("ids"), count_ids, "id bigint, uses bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary.size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _write(
    batches: Iterable[pa.RecordBatch], uri: str, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write one file per run of consecutive documents, named after the run's first row id."""
    id_to_rank = np.argsort(np.frombuffer(read_file(uri, _RANKS_FILE), "<u4")).astype(
        "<u4"
    )
    blocks = _blocks_by_run(batches, block_tokens * np.dtype(dtype).itemsize)
    for first_row_id, run in groupby(blocks, key=itemgetter(0)):
        name, entries = f"{first_row_id:016x}.tokens", []
        with create_file(uri, name) as stream:
            for _, block in run:
                ids, offsets = arrays.from_binary_array(block["ids"], dtype)
                content = _encode_block(block["doc_id"], id_to_rank[ids], offsets)
                entries.append(
                    dict(
                        file=name,
                        position=stream.tell(),
                        size=len(content),
                        n_tokens=len(ids),
                    )
                )
                stream.write(content)
        yield pa.RecordBatch.from_pylist(entries)


def _blocks_by_run(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield document blocks, each keyed by the first row id (``place``) of its contiguous run."""
    first_row_id = next_row_id = None
    for batch in batches:
        row_ids = batch["place"].to_numpy()
        for start, end in pairwise(
            arrays.run_offsets(row_ids - np.arange(len(row_ids)))
        ):
            if row_ids[start] != next_row_id:
                first_row_id = int(row_ids[start])
            next_row_id = row_ids[end - 1] + 1
            run = batch[start:end]
            for rows in arrays.slice_by_cost(
                pc.binary_length(run["ids"]).to_numpy(), block_bytes
            ):
                yield first_row_id, run[rows]


def _encode_block(doc_ids: pa.Array, ranks: np.ndarray, offsets: np.ndarray) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"], documents["no_id"] = doc_ids.fill_null(0), doc_ids.is_null()
    documents["n_tokens"] = np.diff(offsets)
    control, data = stream_vbyte.encode(ranks)
    body = b"".join(part.tobytes() for part in (documents, control, data))
    return (
        _HEADER.pack(_MAGIC, len(documents), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _read_blocks(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    rank_to_id = np.frombuffer(read_file(uri, _RANKS_FILE), "<u4")
    for block in (block for batch in batches for block in batch.to_pylist()):
        content = read_file(uri, block["file"], block["position"], block["size"])
        magic, n_docs, n_tokens, _, checksum = _HEADER.unpack_from(content)
        body = np.frombuffer(content, np.uint8, offset=_HEADER.size)
        if magic != _MAGIC or zlib.crc32(body) != checksum:
            raise ValueError(f"{block['file']} is damaged at byte {block['position']}")
        sizes = [n_docs * _DOCUMENT_DTYPE.itemsize, stream_vbyte.control_size(n_tokens)]
        doc_metadata, control, data = np.split(body, np.cumsum(sizes))
        documents = doc_metadata.view(_DOCUMENT_DTYPE)
        offsets = arrays.lengths_to_offsets(documents["n_tokens"])
        ids = rank_to_id[stream_vbyte.decode(control, data, n_tokens)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["no_id"].copy()
                ),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": arrays.to_binary_array(ids, offsets),
            }
        )
