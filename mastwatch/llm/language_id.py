"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share hash functions, and each cell holds one bit per language.
ANDing an n-gram's cells therefore returns all languages that contain it in a single lookup. The
prediction is the language with the most hits over a text, after correcting for false positives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from mastwatch.llm import arrays
from mastwatch.llm.documents import document_text, select_id_and_text
from mastwatch.llm.runtime import keep, map_batches
from mastwatch.llm.texts import lowercase_code_points, text_chunks
from mastwatch.validation import InputError, require_columns

UNDETERMINED_LANGUAGE = "und"
NGRAM_SIZES = (2, 3, 4)
MAX_LANGUAGES = 512
NUM_PROBES = 3
CELLS_PER_NGRAM = 10

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Language ``n`` uses bit ``n % 8`` of ``slices`` row ``n // 8``."""

    languages: list[str]
    slices: np.ndarray
    false_positive_rates: np.ndarray

    def hits(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the n-grams of each text that match each language's filter."""
        hits = np.zeros((len(offsets) - 1, len(self.languages)), np.int64)
        cells = _cells(ngrams, self.slices.shape[1])
        for row, cell_bits in enumerate(self.slices):
            masks = np.bitwise_and.reduce(cell_bits[cells], axis=0)
            for lang_idx in range(8 * row, min(8 * row + 8, len(self.languages))):
                hits[:, lang_idx] = arrays.segment_sums(
                    masks >> lang_idx % 8 & 1, offsets
                )
        return hits


def train_language_filters(
    docs: DataFrame,
    docs_per_language: int = 5000,
    min_share: float = 2e-5,
    min_contrast: float = 0.2,
) -> LanguageFilters:
    """Train the filters on a sample of about ``docs_per_language`` texts per ``lang``.

    A language's filter includes n-grams with a relative frequency of at least ``min_share``, which
    caps it at ``1 / min_share`` entries for any corpus. To exclude foreign-language quotations,
    that frequency must also be at least ``min_contrast`` times the n-gram's highest frequency in
    any language. Rows with a null language or no letters are ignored. Duplicate rows are all
    counted.

    Raises:
        InputError: If there are more than ``MAX_LANGUAGES`` languages. This limit bounds the
            broadcast size.
    """
    require_columns(docs, ["doc_id", "text", "lang"], "documents")
    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 40)) / (1 << 40)
    labelled = docs.select(
        col("lang").cast("string"), document_text(), sample_key.alias("lot")
    )
    labelled = labelled.filter(isnotnull("lang"))
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    languages = lit(list(doc_counts)).cast("array<string>")
    doc_count_map = map_from_arrays(
        languages, lit(list(doc_counts.values())).cast("array<long>")
    )
    is_sampled = col("lot") * doc_count_map[col("lang")] < docs_per_language
    sample = labelled.filter(is_sampled & col("text").rlike(_LETTER_PATTERN))
    partial_counts = map_batches(
        sample, _count_ngrams, "lang string, ngram bigint, uses bigint"
    )
    counts = keep(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("uses").alias("uses")),
        "ngram-counts",
    )
    totals = broadcast(counts.groupBy("lang").agg(F.sum("uses").alias("total")))
    share = col("uses") / col("total")
    frequent_ngrams = (
        counts.join(totals, "lang")
        .filter(share >= min_share)
        .withColumn("greatest", F.max(share).over(Window.partitionBy("ngram")))
        .filter(share >= min_contrast * col("greatest"))
    )
    return _build_filters(frequent_ngrams.select("lang", "ngram").toArrow())


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each full text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score ranges from 0 to 1: the top language's hit rate margin over the runner-up, divided by
    the runner-up's miss rate. Ties resolve to the first language in code point order, with score 0.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the filters
    contain no languages. Rows are scored independently, so null ids and duplicate rows are
    preserved. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def identify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _identify_chunk(chunk, broadcast_filters.value)
            for chunk in text_chunks(batches)
        )

    texts = select_id_and_text(docs).withColumn(
        "has_letter", col("text").rlike(_LETTER_PATTERN)
    )
    return map_batches(
        texts, identify_batches, "doc_id bigint, lang_pred string, score double"
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and offsets for each n-gram size, collapsing consecutive word separators."""
    chars, offsets = lowercase_code_points(texts)
    chars = np.insert(chars, np.repeat(offsets, 2)[1:-1], 0)
    offsets = offsets + 2 * np.arange(len(offsets))
    keep_mask = (chars != 0) | (np.roll(chars, 1) != 0)
    keep_mask[offsets[:-1]] = True
    chars = chars[keep_mask]
    lengths = arrays.segment_sums(keep_mask, offsets)
    ends = np.cumsum(lengths)
    hashes = arrays.extend_hash(0, chars)
    in_bounds = np.ones(len(chars), bool)
    for size in range(2, max(NGRAM_SIZES) + 1):
        hashes = arrays.extend_hash(hashes[:-1], chars[size - 1 :])
        in_bounds[(ends - size + 1)[lengths >= size - 1]] = False
        if size in NGRAM_SIZES:
            yield hashes[in_bounds[: len(hashes)]], arrays.lengths_to_offsets(
                (lengths - size + 1).clip(min=0)
            )


def _cells(ngrams: np.ndarray, size: int) -> np.ndarray:
    """Return one row of cell indices per probe by double hashing. ``size`` must be a power of two."""
    base = ngrams.astype(np.uint32)
    stride = (ngrams >> 32).astype(np.uint32) | 1
    return (base + stride * np.arange(NUM_PROBES, dtype=np.uint32)[:, None]) & (
        size - 1
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoded = batch["lang"].dictionary_encode()
        for lang_idx, language in enumerate(encoded.dictionary):
            for chunk in text_chunks(
                [batch.filter(encoded.indices.to_numpy() == lang_idx)]
            ):
                for ngrams, _ in _hash_ngrams(chunk["text"]):
                    distinct, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    languages = pa.repeat(language, len(distinct))
                    yield pa.record_batch(
                        {"lang": languages, "ngram": distinct, "uses": counts}
                    )


def _build_filters(entries: pa.Table) -> LanguageFilters:
    by_language = (
        entries.group_by("lang").aggregate([("ngram", "list")]).sort_by("lang")
    )
    ngram_sets = [
        ngrams.values.to_numpy().view(np.uint64) for ngrams in by_language["ngram_list"]
    ]
    size = 1 << (CELLS_PER_NGRAM * max(map(len, ngram_sets), default=0)).bit_length()
    bits = np.zeros((len(ngram_sets), size), bool)
    for lang_idx, ngrams in enumerate(ngram_sets):
        bits[lang_idx, _cells(ngrams, size)] = True
    slices = np.packbits(bits, axis=0, bitorder="little")
    return LanguageFilters(
        by_language["lang"].to_pylist(), slices, bits.mean(axis=1) ** NUM_PROBES
    )


def _identify_chunk(chunk: pa.RecordBatch, filters: LanguageFilters) -> pa.RecordBatch:
    hits, n_ngrams = 0, 0
    for ngrams, offsets in _hash_ngrams(chunk["text"]):
        hits = hits + filters.hits(ngrams, offsets)
        n_ngrams = n_ngrams + np.diff(offsets)
    fp_rates = filters.false_positive_rates
    hit_rates = (
        (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / (1 - fp_rates)
    ).clip(0, 1)
    # Pad with two zero columns so the top two rates exist even with fewer than two languages.
    hit_rates = np.pad(hit_rates, ((0, 0), (0, 2)))
    second_best, best = np.sort(hit_rates, axis=1)[:, -2:].T
    has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
    predicted_idx = np.where(
        has_letter, hit_rates.argmax(axis=1), len(filters.languages)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang_pred": pa.array([*filters.languages, UNDETERMINED_LANGUAGE]).take(
                predicted_idx
            ),
            "score": has_letter
            * (best - second_best)
            / np.maximum(1 - second_best, 1e-12),
        }
    )
