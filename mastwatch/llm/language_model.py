"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
All training n-grams are counted, with no pruning. The tables are stored in a shared folder and
memory-mapped by the workers, so scoring is a single scan with no shuffle or broadcast.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mastwatch.llm import arrays, ngram_counts
from mastwatch.llm.documents import select_id_and_text
from mastwatch.llm.hash_arrays import SHARDS_PER_FILE, ShardLayout, MappedTable
from mastwatch.llm.ngram_counts import (
    NUM_VALUE_COLUMNS,
    COUNT,
    FOLLOWER_KINDS,
    FOLLOWERS,
    Tokens,
)
from mastwatch.llm.runtime import keep_briefly, map_batches
from mastwatch.llm.texts import text_chunks
from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_MANIFEST = "model.json"
_SCORING_CHUNK_BYTES = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained n-gram model.

    ``tables`` and ``discounts`` are ordered from unigrams up. ``root`` is the empty context's row.
    """

    train_tokens: int
    distinct_tokens: int
    vocabulary: ShardLayout
    tables: list[ShardLayout]
    discounts: list[list[float]]
    root: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model that was trained in or copied to ``folder``."""
        model_dir = Folder(spark, folder)
        manifest = json.loads(model_dir.read_text(_MANIFEST))
        layouts = [manifest["vocabulary"], *manifest["tables"]]
        vocabulary, *tables = (
            ShardLayout(**layout | {"folder_uri": model_dir.uri}) for layout in layouts
        )
        return cls(**manifest | {"vocabulary": vocabulary, "tables": tables})


def train_language_model(
    docs: DataFrame, folder: str, order: int = 3, shard_rows: int = 500_000
) -> LanguageModel:
    """Train a model on the ``text`` column and write it to ``folder``, which must be new or empty.

    ``shard_rows`` is the number of n-grams a task sorts at once. Null texts are treated as empty
    and contribute only the end token. Duplicate rows are all counted. With no training texts,
    every word is out of vocabulary.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    sc = docs.sparkSession.sparkContext
    model_dir = Folder(docs.sparkSession, folder)
    if model_dir.contains("*"):
        raise InputError(f"{folder} is not empty")
    texts = select_id_and_text(docs).select("text")
    run_id = uuid.uuid4().hex[:12]

    def build_layout(
        name: str, n_rows: int, columns: int, whole_hashes: bool = False
    ) -> ShardLayout:
        n_shards = -(-n_rows // shard_rows)
        n_files = max(
            min(n_shards, 2 * sc.defaultParallelism), -(-n_shards // SHARDS_PER_FILE)
        )
        return ShardLayout(
            model_dir.uri, f"{name}-{run_id}", n_shards, n_files, columns, whole_hashes
        )

    with keep_briefly(ngram_counts.count_words(texts), "word-counts") as word_counts:
        n_tokens, n_distinct = (
            n or 0 for n in word_counts.agg(F.sum("uses"), count("*")).first()
        )
        vocabulary = build_layout("words", n_distinct, columns=2, whole_hashes=True)
        if n_tokens:
            ngram_counts.write_vocabulary(word_counts, vocabulary)
    tables = [
        build_layout(f"order{n}", n_tokens, NUM_VALUE_COLUMNS) for n in range(1, order)
    ]
    tables.append(build_layout(f"order{order}", n_tokens, columns=1))
    count_stats = (
        _write_ngram_tables(texts, vocabulary, tables)
        if n_tokens
        else [[0] * 6] * order
    )
    total, n1, n2, *n3_plus = count_stats[0]
    discounts = [_estimate_discounts(stats) for stats in count_stats]
    root = [0, total, n1, n2, sum(n3_plus)]
    model = LanguageModel(n_tokens, n_distinct, vocabulary, tables, discounts, root)
    model_dir.create_text(_MANIFEST, json.dumps(asdict(model)))
    return model


def _write_ngram_tables(
    texts: DataFrame, vocabulary: ShardLayout, tables: list[ShardLayout]
) -> list[list[int]]:
    """Write the tables, highest order first, and return their count statistics, unigrams first."""
    vocabulary.distribute(texts.sparkSession.sparkContext)
    partial_counts = ngram_counts.count_highest_order_ngrams(
        texts, vocabulary, tables[-1], len(tables)
    )
    count_stats = []
    with ExitStack() as stack:
        for order in range(len(tables), 0, -1):
            lower_order_table = tables[order - 2] if order > 1 else None
            step_output = ngram_counts.write_ngram_table(
                partial_counts, order, tables[order - 1], lower_order_table
            )
            # Release the previous step's partial counts as soon as this step has consumed them.
            with stack.pop_all():
                partial_counts = stack.enter_context(
                    keep_briefly(step_output, "ngram-parcels")
                )
            sums = partial_counts.agg(*(F.sum(col("tally")[n]) for n in range(6)))
            count_stats.insert(0, list(sums.first()))
    return count_stats


def _estimate_discounts(stats: Sequence[int]) -> list[float]:
    """Estimate discounts from counts of counts: ``stats[n]`` n-grams have a count of ``n``."""
    if min(stats[1:5]) > 0:
        scale = stats[1] / (stats[1] + 2 * stats[2])
        discounts = [n - (n + 1) * scale * stats[n + 1] / stats[n] for n in (1, 2, 3)]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, log10 text probability (``score``) and ``perplexity``.

    ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
    Out-of-vocabulary words share one probability. ``unigram_score`` is a baseline: the log10
    probability under a unigram model with add-0.5 smoothing. Texts are never truncated, and null
    texts are scored as empty. Rows are scored independently, so null ids and duplicate rows are
    preserved. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    for layout in (model.vocabulary, *model.tables):
        layout.distribute(docs.sparkSession.sparkContext)
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
    scored = map_batches(
        select_id_and_text(docs), partial(_score_batches, model=model), schema
    )
    return scored.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    vocabulary, *tables = map(MappedTable, (model.vocabulary, *model.tables))
    smoothed_total = model.train_tokens + 0.5 * (model.distinct_tokens + 1)
    for chunk in text_chunks(batches, _SCORING_CHUNK_BYTES):
        tokens = Tokens.of(chunk["text"], vocabulary, len(tables))
        unigram_scores, ngram_scores = (
            arrays.segment_sums(np.log10(probs), tokens.offsets, np.float64)
            for probs in (
                (tokens.uses + 0.5) / smoothed_total,
                _interpolate_probabilities(tokens, tables, model),
            )
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": arrays.segment_sums(tokens.uses > 0, tokens.offsets),
                "unigram_score": unigram_scores,
                "score": ngram_scores,
            }
        )


def _interpolate_probabilities(
    tokens: Tokens, tables: list[MappedTable], model: LanguageModel
) -> np.ndarray:
    """Interpolate from the uniform distribution up to each token's longest observed context."""
    ids = tokens.ids
    probs = np.full(len(ids), 1 / (model.distinct_tokens + 1))
    positions = np.arange(len(ids) if model.train_tokens else 0)
    hashes = np.zeros(len(positions), np.uint64)
    contexts = np.broadcast_to(model.root, (len(positions), NUM_VALUE_COLUMNS))
    for table, discounts in zip(tables, model.discounts):
        hashes = arrays.extend_hash(hashes, ids[positions])
        rows = table.lookup(hashes)
        discounted_counts = (
            rows[:, COUNT] - np.array([0, *discounts])[rows[:, COUNT].clip(max=3)]
        )
        backoff_mass = contexts[:, FOLLOWER_KINDS] @ np.array(discounts)
        probs[positions] = (
            discounted_counts + backoff_mass * probs[positions]
        ) / contexts[:, FOLLOWERS]
        if table is not tables[-1]:
            can_extend = (rows[:, FOLLOWERS] > 0) & (positions < len(ids) - 1)
            positions = positions[can_extend] + 1
            hashes = hashes[can_extend]
            contexts = rows[can_extend]
    return probs[tokens.places]
