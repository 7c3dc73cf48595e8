"""Line deduplication: remove exact and near duplicates of earlier lines.

Lines within the edit distance bound share a variant in their deletion neighbourhoods (Bocek, Hunt
and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Variant hashes are the join key.
Each line is paired only with the earliest line that has the variant, and these candidate pairs are
verified against their texts. Two lossless optimizations run first: identical lines are
deduplicated, and variant generation is skipped for lines that share no segment with another line.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.functions.compose import with_columns_once
from mastwatch.llm import arrays
from mastwatch.llm.documents import KEY_TYPE, WORD, to_keyed_rows, let, from_keyed_rows
from mastwatch.llm.runtime import keep, keep_briefly, map_batches
from mastwatch.llm.texts import code_points, text_chunks, hash_words

_LINE_POSITION_TYPE = f"struct<doc: {KEY_TYPE}, line_no: int>"
_MAX_VARIANTS_PER_BATCH = 200_000


@dataclass(frozen=True)
class EditDistanceBound:
    """Lines match if they differ by at most ``edits`` insertions, deletions or substitutions.

    Lines shorter than ``min_length`` units match only exact duplicates. When the unit is words,
    whitespace between them is ignored. A line of n units has about (2n) ** edits variants.
    """

    edits: int = 1
    unit: Literal["word", "character"] = "word"
    min_length: int = 5

    def __post_init__(self) -> None:
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.edits < self.min_length
        ):
            raise ValueError(f"not a usable edit bound: {self}")

    def symbols(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_words(lines) if self.unit == "word" else code_points(lines)

    def holds_for(self, left: str, right: str) -> bool:
        if self.unit == "word":
            return _within(left.encode().split(), right.encode().split(), self.edits)
        return _within(left, right, self.edits)


def _within(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Check that the Levenshtein distance is at most ``max_edits``; linear time for a fixed bound."""
    if max_edits == 0 or left == right:
        return left == right
    min_length = min(len(left), len(right))
    prefix_len = next((n for n in range(min_length) if left[n] != right[n]), min_length)
    skips = ((1, 1), (1, 0), (0, 1))
    return any(
        _within(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in skips
    )


def dedup_lines(
    docs: DataFrame, bound: EditDistanceBound = EditDistanceBound()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines`` and ``removed_lines``.

    A line is removed if it matches any earlier line, even one that is itself removed. Lines are
    ordered by document id (nulls last, ties broken by a hash of the text), then by line number.
    ``removed_lines`` holds zero-based line numbers. Lines with no words are always kept, so null
    and empty texts are returned unchanged. Lines are compared in full, regardless of length. Rows
    with the same id and text are treated as one document, and each gets the same result. Empty
    input returns no rows. Other columns are ignored, regardless of their names.
    """
    cleaned = _remove_duplicate_lines(docs, bound)
    return cleaned.select("doc.doc_id", "text", "n_lines", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame, bound: EditDistanceBound = EditDistanceBound()
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines` and drop documents that lose all their words.

    ``n_chars`` is recomputed if present, and all other columns pass through.
    """
    cleaned = _remove_duplicate_lines(docs, bound)
    return from_keyed_rows(
        cleaned.filter((size("removed_lines") == 0) | col("text").rlike(WORD))
    )


def _remove_duplicate_lines(docs: DataFrame, bound: EditDistanceBound) -> DataFrame:
    rows = to_keyed_rows(docs)
    duplicates = _find_duplicate_lines(rows.select("doc", "text"), bound)
    removed = coalesce("line_nos", array().cast("array<int>"))
    joined = join_hot_keys(rows.drop("text"), duplicates, ["doc"], "left")
    lines = split("row.text", "\n")

    def rebuild_text(lines: Column) -> Column:
        line_nos = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    n_lines = coalesce(array_size(lines), lit(0))
    columns = {
        "text": let(lines, rebuild_text),
        "n_lines": n_lines,
        "removed_lines": removed,
    }
    return with_columns_once(joined, columns)


def _find_duplicate_lines(texts: DataFrame, bound: EditDistanceBound) -> DataFrame:
    """Return each ``doc`` that has duplicate lines, with their ``line_nos``."""
    exploded = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    non_blank = exploded.filter(col("text").rlike(WORD))
    fingerprinted = map_batches(
        non_blank.select(struct("doc", "line_no").alias("place"), "text"),
        partial(_fingerprint_lines, bound=bound),
        f"place {_LINE_POSITION_TYPE}, fingerprint binary, anchors array<bigint>",
    )
    with keep_briefly(fingerprinted, "lines") as lines:
        deduplicated = lines.groupBy("fingerprint").agg(
            F.min("place").alias("first"),
            count("*").alias("copies"),
            any_value("anchors").alias("anchors"),
        )
        with keep_briefly(deduplicated, "distinct-lines") as distinct_lines:
            duplicate_groups = distinct_lines.filter("copies > 1").select(
                "fingerprint", "first"
            )
            exact_duplicates = join_hot_keys(
                lines, duplicate_groups, ["fingerprint"]
            ).filter("place != first")
            with keep_briefly(
                _find_candidate_lines(texts, distinct_lines), "suspect-lines"
            ) as candidates:
                positions = exact_duplicates.select("place").unionByName(
                    _find_near_duplicates(candidates, bound)
                )
                return keep(_group_by_document(positions), "repeated-lines")


def _group_by_document(positions: DataFrame) -> DataFrame:
    line_nos = sort_array(collect_set("place.line_no")).alias("line_nos")
    return positions.groupBy(col("place.doc").alias("doc")).agg(line_nos)


def _fingerprint_lines(
    batches: Iterable[pa.RecordBatch], bound: EditDistanceBound
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        symbols, offsets = bound.symbols(chunk["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(symbols[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        anchors = _hash_anchors(symbols, offsets, bound)
        yield pa.record_batch(
            {"place": chunk["place"], "fingerprint": fingerprints, "anchors": anchors}
        )


def _hash_anchors(
    symbols: np.ndarray, offsets: np.ndarray, bound: EditDistanceBound
) -> pa.ListArray:
    """Hash segments (anchors) of each line so that matching lines share at least one hash.

    By the pigeonhole principle, one of ``edits + 1`` disjoint segments is unchanged and has no more
    edits than segments on either side. It is therefore a prefix, a suffix or a slightly shifted
    inner segment. Lines with compatible lengths share a length class, which determines the segment
    boundaries.
    """
    max_edits = bound.edits
    lengths = np.diff(offsets)
    hashes = arrays.RangeHashes(symbols)
    class_width = 4 * max(max_edits, 1)
    eligible = np.flatnonzero((lengths >= bound.min_length) & (max_edits > 0))
    near_boundary = eligible[
        (lengths[eligible] + max_edits) // class_width
        > lengths[eligible] // class_width
    ]
    line_idx = np.concatenate([eligible, near_boundary])
    length_class = np.concatenate(
        [lengths[eligible] // class_width, lengths[near_boundary] // class_width + 1]
    )
    segment_len = np.maximum(
        length_class * class_width - max_edits, bound.min_length
    ) // (max_edits + 1)
    line_start = offsets[line_idx]
    suffix_start = offsets[line_idx + 1] - segment_len
    segments = [(max_edits, suffix_start)] + [
        (
            segment_idx,
            np.minimum(line_start + segment_idx * segment_len + shift, suffix_start),
        )
        for segment_idx in range(max_edits)
        for shift in range(-segment_idx, segment_idx + 1)
    ]
    keys = [
        arrays.extend_hash(
            hashes(start, start + segment_len),
            length_class * (max_edits + 1) + segment_idx,
        )
        for segment_idx, start in segments
    ]
    keys_by_line = np.stack(keys, axis=1)[np.argsort(line_idx, kind="stable")]
    counts = np.bincount(line_idx, minlength=len(lengths)) * len(segments)
    return arrays.to_list_array(
        keys_by_line.ravel().view(np.int64), arrays.lengths_to_offsets(counts)
    )


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return distinct lines that share an anchor: ``place``, ``text`` and an increasing ``line`` id."""
    anchors = distinct_lines.select(
        col("first").alias("place"), explode("anchors").alias("anchor")
    )
    shared_anchors = anchors.groupBy("anchor").count().filter("count > 1")
    candidate_line_nos = _group_by_document(
        join_hot_keys(anchors, shared_anchors, ["anchor"], "left_semi")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "line_nos", lambda n: struct(n.alias("line_no"), lines[n].alias("text"))
        )

    extracted = join_hot_keys(texts, candidate_line_nos, ["doc"]).select(
        "doc", inline(let(split("text", "\n"), extract_lines))
    )
    lines = extracted.select(struct("doc", "line_no").alias("place"), "text").distinct()
    return lines.orderBy("place").withColumn("line", monotonically_increasing_id())


def _find_near_duplicates(candidates: DataFrame, bound: EditDistanceBound) -> DataFrame:
    """Return the ``place`` of each candidate within the edit distance bound of an earlier one.

    Two lines that share a variant match if the deletions of one fit within the remaining edit
    budget of the other. Each variant therefore needs only its earliest line per deletion count.
    """
    variants = map_batches(
        candidates.select("line", "text"),
        partial(_emit_variants, bound=bound),
        "variant bigint, line bigint, deleted tinyint, spare tinyint",
    )
    line_id = col("line")
    deletions = col("deleted")
    earliest_ids = [
        F.min(when(deletions <= limit, line_id)) for limit in range(bound.edits + 1)
    ]
    shared_variants = (
        variants.groupBy("variant")
        .agg(array(*earliest_ids).alias("earliest"), F.max(line_id).alias("latest"))
        .filter(array_min("earliest") < col("latest"))
    )
    pairs = (
        join_hot_keys(variants, shared_variants, ["variant"])
        .select(line_id, get("earliest", col("spare")).alias("earlier"))
        .filter("earlier < line")
        .distinct()
    )
    earlier_lines = candidates.select(
        line_id.alias("earlier"), col("text").alias("earlier_text")
    )
    pairs_with_text = pairs.join(candidates, "line").join(earlier_lines, "earlier")
    return map_batches(
        pairs_with_text,
        partial(_verify_candidates, bound=bound),
        f"place {_LINE_POSITION_TYPE}",
    )


def _emit_variants(
    batches: Iterable[pa.RecordBatch], bound: EditDistanceBound
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        line_ids = chunk["line"].to_numpy()
        for row, keys, deletions, edit_budget in _hash_variants(
            *bound.symbols(chunk["text"]), bound.edits
        ):
            yield pa.record_batch(
                {
                    "variant": keys.view(np.int64),
                    "line": line_ids[row],
                    "deleted": np.full(len(row), deletions, np.int8),
                    "spare": np.full(len(row), edit_budget, np.int8),
                }
            )


def _hash_variants(
    symbols: np.ndarray, offsets: np.ndarray, max_edits: int
) -> Iterator[tuple]:
    """Hash all variants of each line with up to ``max_edits`` edits, in constant time per variant.

    An edit either deletes a unit or, to model a substitution, replaces it with a placeholder that
    matches only another placeholder. Yields the row indices, the hashes, the deletion count and
    the remaining edit budget.
    """
    hashes = arrays.RangeHashes(symbols)

    def expand_variants(row, prefix_hash, prefix_len, pos, deletions, edit_budget):
        """Yield variants from the edited prefix (``prefix_hash``, ``prefix_len``) before ``pos``."""
        end = offsets[row + 1]
        full_hash = (
            prefix_hash + hashes.polynomials(pos, end) * hashes.powers[prefix_len]
        )
        yield row, arrays.extend_hash(
            full_hash * arrays.GOLDEN_RATIO_64, prefix_len + end - pos
        ), deletions, edit_budget
        for part in (
            arrays.slice_by_cost(end - pos, _MAX_VARIANTS_PER_BATCH)
            if edit_budget
            else ()
        ):
            n_positions = (end - pos)[part]
            parent = np.repeat(np.arange(part.start, part.stop), n_positions)
            start = pos[parent]
            edit_pos = arrays.ranges(pos[part], n_positions)
            next_hash = (
                prefix_hash[parent]
                + hashes.polynomials(start, edit_pos)
                * hashes.powers[prefix_len[parent]]
            )
            next_len = prefix_len[parent] + edit_pos - start
            masked_hash = next_hash + arrays.extend_hash(0, next_len)
            yield from expand_variants(
                row[parent],
                next_hash,
                next_len,
                edit_pos + 1,
                deletions + 1,
                edit_budget - 1,
            )
            yield from expand_variants(
                row[parent],
                masked_hash,
                next_len + 1,
                edit_pos + 1,
                deletions,
                edit_budget - 1,
            )

    rows = np.arange(len(offsets) - 1)
    return expand_variants(
        rows,
        np.zeros(len(rows), np.uint64),
        np.zeros_like(rows),
        offsets[:-1],
        0,
        max_edits,
    )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], bound: EditDistanceBound
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        is_match = map(
            bound.holds_for,
            chunk["text"].to_pylist(),
            chunk["earlier_text"].to_pylist(),
        )
        yield chunk.select(["place"]).filter(pa.array(is_match, pa.bool_()))
