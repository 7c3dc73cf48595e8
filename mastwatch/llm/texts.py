"""Vectorized word and character operations on batches of texts. Texts must not be null."""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from mastwatch.llm.arrays import (
    RangeHashes,
    from_binary_array,
    lengths_to_offsets,
    slice_by_cost,
)

CHUNK_BYTES = 1_000_000

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of bounded ``text`` size. An oversized text gets its own chunk."""
    for batch in batches:
        for rows in slice_by_cost(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of each text's runs of true values, and per-text run offsets."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    is_boundary = ~(before & after)
    is_boundary[offsets] = True
    starts = np.flatnonzero(after & is_boundary)
    return (
        starts,
        np.flatnonzero(before & is_boundary),
        np.searchsorted(starts, offsets),
    )


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return word hashes and offsets. ``lower`` lowercases A-Z."""
    data, offsets = from_binary_array(texts)
    hashes = [np.zeros(0, np.uint64)]
    counts = [np.zeros(0, np.int64)]
    for rows in slice_by_cost(np.diff(offsets), CHUNK_BYTES):
        bounds = offsets[rows.start : rows.stop + 1]
        chunk = data[bounds[0] : bounds[-1]]
        in_word = (chunk != 0x20) & ((chunk < 0x09) | (chunk > 0x0D))
        starts, ends, word_offsets = runs(in_word, bounds - bounds[0])
        hashes.append(
            RangeHashes(_ASCII_LOWER[chunk] if lower else chunk)(starts, ends)
        )
        counts.append(np.diff(word_offsets))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = from_binary_array(texts)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and offsets. All but letters and combining marks map to 0."""
    codes, offsets = code_points(texts)
    return _letter_table()[codes], offsets


@cache
def _letter_table() -> np.ndarray:
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codes.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(codes)
    for letters in regex.finditer(r"[\p{L}\p{M}]+", characters):
        table[letters.start() : letters.end()] = codes[letters.start() : letters.end()]
    for uppercase in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
        table[ord(uppercase)] = ord(uppercase.lower()[0])
    return table
