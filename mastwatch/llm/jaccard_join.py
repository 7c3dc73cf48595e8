"""Near-duplicate detection: a self-join on the Jaccard similarity of word shingles.

1. Deduplicate exact copies and compute a MinHash signature for each distinct text.
2. Group texts that share a band into an LSH bucket. Search large buckets for cliques (see
   :mod:`mastwatch.llm.cliques`), whose members need not be compared with each other.
3. Split large buckets into blocks. Each pair of blocks forms a tile, unless both belong to the
   bucket's largest clique. No task holds more than two blocks, regardless of bucket size.
4. Compare signatures incrementally within each tile, pruning pairs that are very unlikely to be
   similar. Each pair is assigned to the first band it shares, so it is evaluated only once.
5. Fetch the texts of the remaining candidate pairs and verify their exact similarity.

Pairs are materialized only inside tasks. A tile emits one row per text, with its link count and
the smallest node in its connected component within that tile.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from mastwatch.algorithms.components import connected_components
from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.llm import arrays
from mastwatch.llm.cliques import find_cliques
from mastwatch.llm.documents import KEY_TYPE, to_keyed_rows
from mastwatch.llm.minhash import BUCKET_KEYS, SimilarityConfig
from mastwatch.llm.runtime import keep, map_batches
from mastwatch.llm.texts import text_chunks, hash_words

BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000

_TILE_KEYS = (*BUCKET_KEYS, "low_block", "high_block")
_MAX_PAIRS_PER_BATCH = 50_000
_MAX_CELLS_PER_BATCH = 4_000_000


def find_similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``n_links`` (count of other similar rows).

    A class is a connected component of similar documents, identified by its smallest id (null only
    if all ids are null). Texts of any length are split on ASCII whitespace, and words are compared
    without normalization. A text shorter than one shingle matches only its exact duplicates. Null
    and empty texts match nothing. Null and duplicate ids get no special treatment, so duplicate
    rows link to each other. The threshold is inclusive. Empty input returns no rows. Other columns
    are ignored, regardless of their names.
    """
    return _assign_classes(docs, similarity).select(
        "doc.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each class from :func:`find_similarity_classes`.

    All columns are preserved. Ties on id are broken by a hash of the text. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    leaders = (
        _assign_classes(docs, similarity)
        .filter("doc = leader")
        .select("doc")
        .distinct()
    )
    rows = to_keyed_rows(docs).select("doc", "row").dropDuplicates(["doc"])
    return rows.join(leaders, "doc", "left_semi").select("row.*")


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key, class representative (``leader``) and ``n_links``."""
    rows = to_keyed_rows(docs).select("doc", "text")
    schema = (
        f"doc {KEY_TYPE}, fingerprint binary, shingles bigint, signature array<bigint>"
    )
    signatures = keep(
        map_batches(rows, partial(_compute_signatures, similarity=similarity), schema),
        "signatures",
    )
    non_blank = signatures.filter(isnotnull("fingerprint"))
    deduplicated = non_blank.groupBy("fingerprint").agg(
        F.min("doc").alias("doc"),
        count("*").alias("copies"),
        *(any_value(name).alias(name) for name in ("shingles", "signature")),
    )
    texts = keep(
        deduplicated.withColumn("node", monotonically_increasing_id()), "distinct-texts"
    )
    classes = _build_classes(texts, _find_similarity_links(rows, texts, similarity))
    with_classes = join_hot_keys(non_blank, classes, ["fingerprint"])
    blank = signatures.filter(isnull("fingerprint"))
    return with_classes.select("doc", "leader", "n_links").union(
        blank.select("doc", "doc", lit(0))
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words, offsets = hash_words(chunk["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(words[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        shingles, shingle_offsets = similarity.shingles(words, offsets)
        bands = similarity.signatures(shingles, shingle_offsets).ravel()
        yield pa.record_batch(
            {
                "doc": chunk["doc"],
                "fingerprint": pa.array(
                    fingerprints, pa.binary(), mask=np.diff(offsets) == 0
                ),
                "shingles": np.diff(shingle_offsets),
                "signature": arrays.to_list_array(
                    bands, np.arange(len(offsets)) * similarity.bands
                ),
            }
        )


def _find_similarity_links(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of a ``node``, a partial count of its ``links`` and a connected ``peer``.

    Each of a node's links is counted in exactly one of its rows.
    """
    bucketed = _find_shared_buckets(texts)
    cliques = find_cliques(rows, texts, bucketed.filter("crowded"), similarity)
    candidate_texts = texts.join(bucketed.select("node").distinct(), "node")
    with_cliques = candidate_texts.join(cliques, "node", "left").select(
        "node", "shingles", "signature", coalesce("clique", "node").alias("clique")
    )
    candidates = _contenders(
        _replicate_to_tiles(keep(with_cliques, "candidate-texts")), similarity
    )
    clique_links = cliques.withColumnRenamed("clique", "peer")
    return _verify_candidates(rows, texts, candidates, similarity).unionByName(
        clique_links
    )


def _block_count(members: Column, shingles: Column) -> Column:
    return least(
        ceil(greatest(members / BLOCK_TEXTS, shingles / BLOCK_SHINGLES)), members
    )


def _explode_bands(texts: DataFrame) -> DataFrame:
    return texts.select("*", posexplode("signature").alias(*BUCKET_KEYS)).drop(
        "signature"
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the non-singleton buckets of each ``node``, marked ``crowded`` if over one block."""
    bands = _explode_bands(texts.select("node", "shingles", "signature"))
    members = count("*")
    is_oversized = _block_count(members, F.sum("shingles")) > 1
    buckets = bands.groupBy(*BUCKET_KEYS).agg(
        members.alias("members"), is_oversized.alias("crowded")
    )
    return keep(
        join_hot_keys(bands, buckets.filter("members > 1"), BUCKET_KEYS),
        "shared-buckets",
    )


def _plan_blocks(bucketed: DataFrame) -> DataFrame:
    """Compute the block counts for each bucket that has more than one ``clique``.

    A text outside any clique counts as its own clique. In an oversized bucket, the largest clique
    (``apart``) gets dedicated ``closed`` blocks, numbered after the ``open`` blocks that hold all
    other texts.
    """
    members = col("members")
    shingles = col("shingles")
    largest = col("largest")
    buckets = (
        bucketed.groupBy(*BUCKET_KEYS, "clique")
        .agg(count("*").alias("members"), F.sum(shingles).alias("shingles"))
        .groupBy(*BUCKET_KEYS)
        .agg(
            F.max(struct(members, shingles, "clique")).alias("largest"),
            F.sum(members).alias("members"),
            F.sum(shingles).alias("shingles"),
        )
        .filter(members > largest["members"])
    )
    total_blocks = _block_count(members, shingles)
    isolate_clique = (total_blocks > 1) & (largest["members"] > 1)
    open_blocks = _block_count(
        members - largest["members"], shingles - largest["shingles"]
    )
    closed_blocks = _block_count(largest["members"], largest["shingles"])
    return buckets.select(
        *BUCKET_KEYS,
        when(isolate_clique, largest["clique"]).alias("apart"),
        when(isolate_clique, open_blocks).otherwise(total_blocks).alias("open"),
        when(isolate_clique, closed_blocks).otherwise(0).alias("closed"),
    )


def _replicate_to_tiles(texts: DataFrame) -> DataFrame:
    """Replicate each text to every tile of its ``block``. Closed blocks pair only with open ones."""
    node_hash = xxhash64("node")
    open_blocks = col("open")
    closed_blocks = col("closed")
    in_closed_block = col("clique") == col("apart")
    paired_block = col("facing")
    closed_block = open_blocks + pmod(node_hash, greatest(closed_blocks, lit(1)))
    block = when(in_closed_block, closed_block).otherwise(pmod(node_hash, open_blocks))
    n_tiles = when(in_closed_block, open_blocks).otherwise(open_blocks + closed_blocks)
    bucketed = _explode_bands(texts)
    return (
        join_hot_keys(bucketed, _plan_blocks(bucketed), BUCKET_KEYS)
        .join(texts.select("node", "signature"), "node")
        .withColumn("facing", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {
                "low_block": least(block, paired_block),
                "high_block": greatest(block, paired_block),
            }
        )
        .select(*_TILE_KEYS, block.alias("block"), "node", "clique", "signature")
    )


def _contenders(seats: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Filter ``seats`` (one row per text and tile) to rows with a candidate pair in their tile."""
    tiles = seats.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "block")
    schema = seats.drop("signature").schema.simpleString()
    return keep(
        map_batches(tiles, partial(_prune_candidates, similarity=similarity), schema),
        "contenders",
    )


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch, tile_offsets in arrays.rebatch_by_group(batches, _TILE_KEYS):
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _candidate_pairs(batch, tile_offsets, similarity):
            is_candidate[left] = is_candidate[right] = True
        yield batch.drop_columns("signature").filter(is_candidate)


def _candidate_pairs(
    seats: pa.RecordBatch, tile_offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that are assigned to their tile and pass the signature test.

    Rows within each tile must be sorted by block.
    """
    band, block, low, high = (
        seats[name].to_numpy() for name in ("band", "block", *_TILE_KEYS[2:])
    )
    signatures = seats["signature"].flatten().to_numpy().reshape(len(seats), -1)
    row = np.arange(len(seats))
    tile = arrays.parent_indices(tile_offsets)
    clique = seats["clique"].to_numpy()
    tile_end = tile_offsets[tile + 1]
    high_start = tile_end - arrays.segment_sums(block == high, tile_offsets)[tile]
    right_start = np.select(
        [low == high, block == low], [row + 1, high_start], tile_end
    )
    pair_counts = tile_end - right_start
    for part in arrays.slice_by_cost(pair_counts, _MAX_PAIRS_PER_BATCH):
        left = np.repeat(row[part], pair_counts[part])
        right = arrays.ranges(right_start[part], pair_counts[part])
        is_cross_clique = clique[left] != clique[right]
        left = left[is_cross_clique]
        right = right[is_cross_clique]
        is_first_shared_band = (signatures[left] == signatures[right]).argmax(
            axis=1
        ) == band[left]
        left = left[is_first_shared_band]
        right = right[is_first_shared_band]
        plausible = similarity.plausible(signatures, left, right)
        yield left[plausible], right[plausible]


def _verify_candidates(
    rows: DataFrame,
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return each linked text's ``node``, ``links`` count and a connected ``peer``, per tile."""
    candidate_texts = texts.join(candidates.select("node").distinct(), "node")
    with_text = join_hot_keys(rows, candidate_texts, ["doc"]).select(
        "node", "copies", "signature", "text"
    )
    tiles = candidates.join(with_text.dropDuplicates(["node"]), "node").groupBy(
        *_TILE_KEYS
    )
    schema = "node bigint, links bigint, peer bigint"
    return keep(
        tiles.applyInArrow(lambda tile: _verify_tile(tile, similarity), schema), "links"
    )


def _verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    (batch,) = tile.sort_by("block").combine_chunks().to_batches()
    common = _count_common_shingles(*similarity.shingles(*hash_words(batch["text"])))
    sizes = common.diagonal()
    adjacency = np.zeros(common.shape, bool)
    for left, right in _candidate_pairs(batch, np.array([0, len(batch)]), similarity):
        overlap = common[left, right]
        adjacency[left, right] = (
            overlap / (sizes[left] + sizes[right] - overlap) >= similarity.threshold
        )
    adjacency = adjacency | adjacency.T
    nodes = batch["node"].to_numpy()
    links = adjacency @ batch["copies"].to_numpy()
    result = pa.table(
        {"node": nodes, "links": links, "peer": _component_roots(nodes, adjacency)}
    )
    return result.filter(links > 0)


def _count_common_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the shingle sets, with set sizes on the diagonal."""
    n_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_idx = arrays.parent_indices(offsets)[order]
    distinct = arrays.run_offsets(shingles, text_idx)[:-1]
    shingles = shingles[distinct]
    text_idx = text_idx[distinct]
    posting_offsets = arrays.run_offsets(shingles)
    doc_freqs = np.diff(posting_offsets)
    starts = posting_offsets[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    common = np.zeros((n_texts, n_texts))
    batch_size = max(1, _MAX_CELLS_PER_BATCH // n_texts)
    for batch_start in range(0, len(starts), batch_size):
        part = slice(batch_start, batch_start + batch_size)
        incidence = np.zeros((n_texts, len(doc_freqs[part])), np.float32)
        column = arrays.parent_indices(arrays.lengths_to_offsets(doc_freqs[part]))
        incidence[text_idx[arrays.ranges(starts[part], doc_freqs[part])], column] = 1
        common += incidence @ incidence.T
    np.fill_diagonal(common, np.bincount(text_idx, minlength=n_texts))
    return common


def _component_roots(nodes: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(nodes):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = nodes[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _build_classes(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class ``leader`` and per-copy ``n_links`` for each ``fingerprint``."""
    roots = connected_components(links.select("node", "peer"))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    with_roots = texts.join(link_counts.join(roots, "node"), "node", "left").select(
        "fingerprint",
        "doc",
        coalesce("root", "node").alias("root"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    with_roots = keep(with_roots, "text-classes")
    leaders = with_roots.groupBy("root").agg(F.min("doc").alias("leader"))
    return join_hot_keys(with_roots, leaders, ["root"]).select(
        "fingerprint", "leader", "n_links"
    )
