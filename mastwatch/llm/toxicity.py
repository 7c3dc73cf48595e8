"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

Each word is scored by the toxic-versus-clean log-odds of the word or its stem, smoothed with a
Dirichlet prior. Words without a significant score get a slightly negative default score.
Each segment is tested against the extreme value distribution for clean texts of the same length,
and the total surprisal of a document's significant segments is calibrated into a probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    greatest,
    lit,
    log,
    sqrt,
    when,
    xxhash64,
)

from mastwatch.llm import arrays
from mastwatch.llm.documents import document_id, select_id_and_text
from mastwatch.llm.runtime import keep_briefly, map_batches
from mastwatch.llm.segments import ExtremeValues, maximal_segments
from mastwatch.llm.texts import runs, lowercase_code_points, text_chunks
from mastwatch.validation import require_columns

STEM_LENGTH = 5
PRIOR_COUNT = 2.0
MIN_LOG_ODDS = 2.0
MIN_Z_SCORE = 2.5
MAX_TERMS = 200_000
SIGNIFICANCE = 0.05

_PASSAGE_TYPE = "struct<start: bigint, end: bigint, log_odds: double, p_value: double>"


@dataclass(frozen=True)
class Lexicon:
    """Term hashes, their scores (0 if not significant), and the default word score ``drift``.

    To avoid label leakage, training documents are scored leave-one-out. ``scores`` therefore has
    three rows: one clean document held out, one toxic document held out, and none held out.
    """

    terms: np.ndarray
    scores: np.ndarray
    drift: float


@dataclass(frozen=True)
class ToxicityModel:
    """``calibration`` is the intercept and slope of a logistic regression on log(1 + evidence)."""

    lexicon: Lexicon
    chance: ExtremeValues
    calibration: tuple[float, float]


@dataclass(frozen=True)
class _Segments:
    """Segments found in a batch of texts, with code point positions and per-text word counts."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    words: np.ndarray


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> ToxicityModel:
    """Train a model on the texts of at most ``max_labels`` ids, sampled from ``labels`` by hash.

    ``toxic`` is 1 or 0. Null labels and null ids are ignored. Texts are deduplicated, and an id or
    text with conflicting labels counts as toxic. With no toxic examples, all scores are 0.
    """
    require_columns(labels, ["doc_id", "toxic"], "labels")
    valid = labels.select(
        document_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = doc_labels.orderBy(xxhash64("doc_id")).limit(max_labels)
    labelled = select_id_and_text(docs).join(broadcast(sampled), "doc_id")
    deduplicated = labelled.groupBy("text").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    with keep_briefly(deduplicated, "toxicity-examples") as examples:
        lexicon = _learn_lexicon(examples)
        return ToxicityModel(lexicon, *_calibrate(examples, lexicon))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity probability ``score`` and toxic ``passages``.

    A passage has ``start`` and ``end`` code point offsets, ``log_odds`` and a ``p_value``.
    Texts are never truncated, and ties between overlapping segments go to the shorter one.
    A null or empty text gets no passages and the minimum score. Rows are scored independently, so
    null ids and duplicate rows are preserved, and empty input produces no rows. All other
    columns are ignored, regardless of name.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score(chunk, model_bc.value) for chunk in text_chunks(batches))

    schema = f"doc_id bigint, score double, passages array<{_PASSAGE_TYPE}>"
    return map_batches(select_id_and_text(docs), score_batches, schema)


def _hash_words_and_stems(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return word and stem hashes (one row each), word starts, word ends and per-text offsets."""
    letters, text_offsets = lowercase_code_points(texts)
    starts, ends, offsets = runs(letters != 0, text_offsets)
    hashes = arrays.RangeHashes(letters)
    terms = [
        hashes(starts, ends),
        ~hashes(starts, np.minimum(ends, starts + STEM_LENGTH)),
    ]
    text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
    return (
        np.stack(terms).view(np.int64),
        starts - text_starts,
        ends - text_starts,
        offsets,
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in toxic and clean documents. A word counts once per document."""
    for chunk in text_chunks(batches):
        terms, _, _, offsets = _hash_words_and_stems(chunk["text"])
        doc_idx = arrays.parent_indices(offsets)
        _, first_idx = np.unique(terms[0] ^ doc_idx, return_index=True)
        encoded = pa.array(terms[:, first_idx].ravel()).dictionary_encode()
        codes, labels = encoded.indices.to_numpy(), np.tile(
            chunk["toxic"].to_numpy()[doc_idx[first_idx]], 2
        )
        toxic, clean = (
            np.bincount(codes[labels == y], minlength=len(encoded.dictionary))
            for y in (1, 0)
        )
        yield pa.record_batch(
            {"term": encoded.dictionary, "toxic": toxic, "clean": clean}
        )


def _learn_lexicon(examples: DataFrame) -> Lexicon:
    partial_counts = map_batches(
        examples, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    totals = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    with keep_briefly(
        partial_counts.groupBy("term").agg(*totals), "toxicity-terms"
    ) as counts:
        total_toxic, total_clean = (
            1 + (total or 0) for total in counts.agg(*totals).first()
        )
        toxic_prior = PRIOR_COUNT * total_toxic / (total_toxic + total_clean)
        scores = []
        for held_out_toxic, held_out_clean in ((0, 1), (1, 0), (0, 0)):
            toxic = greatest(col("toxic") - held_out_toxic, lit(0)) + toxic_prior
            clean = greatest(col("clean") - held_out_clean, lit(0)) + (
                PRIOR_COUNT - toxic_prior
            )
            log_odds = log(toxic / clean) - math.log(total_toxic / total_clean)
            threshold = greatest(
                MIN_Z_SCORE * sqrt(1 / toxic + 1 / clean), lit(MIN_LOG_ODDS)
            )
            scores.append(when(log_odds >= threshold, log_odds).otherwise(0.0))
        top_terms = (
            counts.withColumn("scores", array(*scores))
            .filter(array_max("scores") > 0)
            .orderBy(array_max("scores").desc(), "term")
            .limit(MAX_TERMS)
            .toArrow()
        )
    score_matrix = (
        top_terms["scores"].combine_chunks().flatten().to_numpy().reshape(-1, 3).T
    )
    other_toxic, other_clean = (
        1 - top_terms[label].to_numpy()[score_matrix[-1] > 0].sum() / total
        for label, total in (("toxic", total_toxic), ("clean", total_clean))
    )
    drift = min(math.log(other_toxic / other_clean), -1e-3)
    return Lexicon(top_terms["term"].to_numpy(), score_matrix, drift)


def _find_segments(
    texts: pa.Array, lexicon: Lexicon, score_rows: np.ndarray
) -> _Segments:
    """Find maximal segments. ``score_rows`` selects the row of ``lexicon.scores`` for each text."""
    terms, starts, ends, offsets = _hash_words_and_stems(texts)
    entries = (
        pc.index_in(terms.ravel(), pa.array(lexicon.terms)).fill_null(-1).to_numpy()
    )
    hits = np.flatnonzero(entries >= 0)
    doc_idx = arrays.parent_indices(offsets)
    word_idx = hits % max(len(doc_idx), 1)
    scores = np.zeros(len(doc_idx))
    np.maximum.at(
        scores, word_idx, lexicon.scores[score_rows[doc_idx[word_idx]], entries[hits]]
    )
    peaks, segments = np.flatnonzero(scores), []
    for low, high in pairwise(arrays.run_offsets(doc_idx[peaks]).tolist()):
        positions, base = peaks[low:high], offsets[doc_idx[peaks[low]]]
        doc_peaks = zip((positions - base).tolist(), scores[positions].tolist())
        segments += [
            (base + a, base + b, s)
            for a, b, s in maximal_segments(doc_peaks, lexicon.drift)
        ]
    first, last, totals = np.array(segments).reshape(-1, 3).T
    first = first.astype(np.int64)
    last = last.astype(np.int64)
    segment_offsets = np.searchsorted(first, offsets)
    return _Segments(
        segment_offsets, starts[first], ends[last], totals, np.diff(offsets)
    )


def _evidence(surprisal: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the surprisal of each text's significant segments, falling back to its best segment."""
    evidence = arrays.segment_sums(
        surprisal * (surprisal >= -math.log(SIGNIFICANCE)), offsets, np.float64
    )
    np.maximum.at(evidence, arrays.parent_indices(offsets), surprisal)
    return evidence


def _calibrate(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[ExtremeValues, tuple[float, float]]:
    """Fit the null distribution and the logistic calibration to leave-one-out scores."""
    lexicon_bc = examples.sparkSession.sparkContext.broadcast(lexicon)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            segments = _find_segments(
                chunk["text"], lexicon_bc.value, chunk["toxic"].to_numpy()
            )
            scores = arrays.to_list_array(segments.scores, segments.offsets)
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "words": segments.words, "scores": scores}
            )

    scored = map_batches(
        examples, scan, "toxic int, words bigint, scores array<double>"
    ).toArrow()
    toxic = scored["toxic"].to_numpy()
    n_words = scored["words"].to_numpy()
    score_lists = scored["scores"].combine_chunks()
    offsets = arrays.lengths_to_offsets(score_lists.value_lengths().to_numpy())
    scores = score_lists.flatten().to_numpy()
    doc_idx = arrays.parent_indices(offsets)
    null_dist = ExtremeValues.fit(
        scores[toxic[doc_idx] == 0], n_words[toxic == 0].sum(), MIN_LOG_ODDS
    )
    evidence = _evidence(null_dist.surprise(scores, n_words[doc_idx]), offsets)
    return null_dist, _fit_logistic(np.log1p(evidence), toxic)


def _fit_logistic(feature: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps.

    A weak Gaussian prior keeps the weights finite when the classes are perfectly separable.
    """
    if not labels.any():
        return -math.inf, 0.0
    design = np.column_stack([np.ones(len(feature)), feature])
    prior = (-4.0, 2.0)
    l2 = 0.2
    weights = np.array(prior)
    for _ in range(100):
        fitted = _logistic(design @ weights)
        gradient = design.T @ (labels - fitted) - l2 * (weights - prior)
        neg_hessian = (design.T * fitted * (1 - fitted)) @ design + l2 * np.eye(2)
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _score(chunk: pa.RecordBatch, model: ToxicityModel) -> pa.RecordBatch:
    segments = _find_segments(chunk["text"], model.lexicon, np.full(len(chunk), -1))
    surprisal = model.chance.surprise(
        segments.scores, segments.words[arrays.parent_indices(segments.offsets)]
    )
    intercept, slope = model.calibration
    significant = surprisal >= -math.log(SIGNIFICANCE)
    passages = pa.StructArray.from_arrays(
        [segments.starts, segments.ends, segments.scores, np.exp(-surprisal)],
        ["start", "end", "log_odds", "p_value"],
    )
    offsets = arrays.lengths_to_offsets(
        arrays.segment_sums(significant, segments.offsets)
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "score": _logistic(
                intercept + slope * np.log1p(_evidence(surprisal, segments.offsets))
            ),
            "passages": arrays.to_list_array(passages.filter(significant), offsets),
        }
    )
