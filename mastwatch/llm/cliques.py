"""Find cliques of texts that are guaranteed to be pairwise similar, using one comparison per text.

Jaccard distance satisfies the triangle inequality, so texts within half the distance threshold of
the same hub are within the threshold of each other. Their links can therefore be counted without
enumerating pairs. A poor choice of hub only makes a clique smaller; it never adds or loses a link.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, mode, octet_length, struct

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.llm.minhash import BUCKET_KEYS, SimilarityConfig
from mastwatch.llm.runtime import keep, keep_briefly, map_batches
from mastwatch.llm.texts import text_chunks, hash_words

_EPSILON = 1e-9


def find_cliques(
    docs: DataFrame,
    nodes: DataFrame,
    hot_buckets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each clique member's ``node``, ``clique`` and number of ``links`` within the clique.

    A clique is identified by its smallest node. ``docs`` has ``doc`` and ``text``, and ``nodes``
    has ``node``, ``doc`` and ``copies``. ``hot_buckets`` lists the nodes in each bucket to search,
    with the bucket size in ``members``.
    """
    if hot_buckets.isEmpty():
        return hot_buckets.selectExpr("node", "node AS clique", "0L AS links").limit(0)
    hub_assignments = keep(_assign_hubs(nodes, hot_buckets), "hub-claims")
    assigned_texts = (
        join_hot_keys(docs, hub_assignments, ["doc"])
        .drop("doc")
        .dropDuplicates(["node"])
    )
    with keep_briefly(assigned_texts, "crowded-texts") as candidates:
        # Every hub belongs to a hot bucket, so it is already among the candidates.
        hubs = candidates.selectExpr("node AS hub", "text AS hub_text")
        is_long_enough = octet_length("hub_text") / 2 <= octet_length("text")
        pairs = join_hot_keys(candidates, hubs, ["hub"]).filter(is_long_enough)
        filter_batches = partial(_filter_near_hub, similarity=similarity)
        matches = keep(
            map_batches(pairs, filter_batches, "node long, copies long, hub long"),
            "near-hubs",
        )
    totals = matches.groupBy("hub").agg(
        F.min("node").alias("clique"), F.sum("copies").alias("total")
    )
    clique_members = join_hot_keys(matches, totals, ["hub"]).filter("total > copies")
    return keep(
        clique_members.selectExpr("node", "clique", "total - copies AS links"),
        "cliques",
    )


def _assign_hubs(nodes: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Return each node with its ``doc``, ``copies`` and the most common ``hub`` of its buckets.

    A bucket's hub is the node with the largest total bucket size across all bands, which favors
    representative texts.
    """
    node_weights = hot_buckets.groupBy("node").agg(F.sum("members").alias("company"))
    hub = max_by("node", struct("company", "node")).alias("hub")
    bucket_hubs = hot_buckets.join(node_weights, "node").groupBy(*BUCKET_KEYS).agg(hub)
    most_common_hub = mode("hub", deterministic=True).alias("hub")
    assignments = (
        join_hot_keys(hot_buckets, bucket_hubs, BUCKET_KEYS)
        .groupBy("node")
        .agg(most_common_hub)
    )
    return assignments.join(nodes.select("node", "doc", "copies"), "node")


def _filter_near_hub(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    min_similarity = (1 + similarity.threshold) / 2 + _EPSILON
    for chunk in text_chunks(batches):
        text_shingles, hub_shingles = (
            _shingle_sets(chunk[name], similarity) for name in ("text", "hub_text")
        )
        scores = np.fromiter(
            map(_jaccard, text_shingles, hub_shingles), float, len(chunk)
        )
        yield chunk.select(["node", "copies", "hub"]).filter(scores >= min_similarity)


def _shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    shingles, offsets = similarity.shingles(*hash_words(texts))
    return (np.unique(shingles[start:end]) for start, end in pairwise(offsets.tolist()))


def _jaccard(one: np.ndarray, other: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(one, other, assume_unique=True))
    return intersection_size / (len(one) + len(other) - intersection_size)
