"""Exact top-k inner product search using norm-sorted vectors and Cauchy-Schwarz bounds.

Follows Li, Chan, Yiu and Mamoulis, "FEXIPRO: Fast and Exact Inner Product Retrieval in Recommender
Systems" (SIGMOD 2017). Items are scanned in descending norm order, so a query stops as soon as the
product of the norms is below its k-th score. Queries and items are first rotated into the items'
SVD basis: the inner product of the leading components, plus the product of the residual norms, is
an upper bound on the score. Only pairs that survive this pruning are scored exactly, in integers.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.llm import arrays
from mastwatch.llm.runtime import keep, map_batches
from mastwatch.validation import require_columns

LEADING_ENERGY = 0.8

_MAX_NORM = 2.0**31
_NO_SCORE_FLOOR = np.iinfo(np.int64).min
_EPSILON = 1e-9
_STEP_ROWS = 128
_MAX_CELLS_PER_BATCH = 1_000_000


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    block_items: int = 8192,
    block_queries: int = 1024,
) -> DataFrame:
    """Return each query's top ``k`` items: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. A task processes one block of each, so
    both may be of any size. An item with the query's own id is skipped, ties go to the smaller
    id, and a query with fewer than ``k`` candidates returns all of them.

    A row is dropped if its id, its vector or any component is null, or if its norm is at least
    2 ** 31, where scores could overflow. Vectors with fewer dimensions, including empty ones, are
    zero-padded. Duplicate rows count once; different queries with the same id share one ranking.
    If either input is empty, so is the result. Other columns are ignored, whatever their names.
    """
    queries, items = keep(_filter_valid_vectors(queries), "queries"), keep(
        _filter_valid_vectors(items), "vectors"
    )
    items_by_norm = items.repartitionByRange(
        1 + items.count() // block_items, desc("norm"), "vec_id"
    )
    items = keep(
        items_by_norm.withColumn("block", spark_partition_id()), "vectors-by-length"
    )
    item_stats = items.agg(
        F.min("block"), F.max("block"), F.max(size("vector"))
    ).first()
    first_block, last_block, num_dims = (value or 0 for value in item_stats)
    basis = items.sparkSession.sparkContext.broadcast(
        _compute_svd_basis(items, max(num_dims, 1))
    )
    batch_id = pmod(xxhash64("vec_id"), lit(1 + queries.count() // block_queries))
    queries = queries.withColumn("batch", batch_id)

    def search_blocks(probes: DataFrame) -> DataFrame:
        block_pairs = probes.select("block", col("batch").alias("for_batch")).distinct()
        grouped_items = join_hot_keys(items, block_pairs, ["block"]).groupBy(
            "block", "for_batch"
        )
        return (
            probes.groupBy("block", "batch")
            .cogroup(grouped_items)
            .applyInArrow(
                lambda query_batch, item_block: _search_block(
                    query_batch, item_block, k, *basis.value
                ),
                "query_id bigint, vec_id bigint, score bigint",
            )
        )

    # Search the highest-norm block first to get per-query score floors for pruning later blocks.
    initial_columns = {"block": lit(first_block), "floor": lit(None).cast("long")}
    initial_scores = keep(
        search_blocks(queries.withColumns(initial_columns)), "first-scores"
    )
    score_floors = initial_scores.groupBy(col("query_id").alias("vec_id")).agg(
        when(count("*") >= k, F.min("score")).alias("floor")
    )
    later_blocks = array_remove(
        sequence(lit(first_block), lit(last_block)), first_block
    )
    norm_bound = col("norm") * col("longest") * (1 + _EPSILON)
    probes = join_hot_keys(
        queries.join(score_floors, "vec_id", "left").withColumn(
            "block", explode(later_blocks)
        ),
        items.groupBy("block").agg(F.max("norm").alias("longest")),
        ["block"],
    ).filter(isnull("floor") | (norm_bound >= col("floor")))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = initial_scores.unionByName(search_blocks(probes))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    require_columns(vectors, ["vec_id", "vector"], "vectors")
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    with_norm_df = typed_df.filter(isnotnull("vec_id")).withColumn("norm", norm)
    return with_norm_df.filter(col("norm") < _MAX_NORM).distinct()


def _to_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``num_dims`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(num_dims, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :num_dims]


def _compute_svd_basis(items: DataFrame, num_dims: int) -> tuple[np.ndarray, int]:
    """Return the right singular vectors as columns, and how many cover ``LEADING_ENERGY``."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_dims, num_dims))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], num_dims).astype(float)
            gram += matrix.T @ matrix
        cell_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": cell_indices, "value": gram.ravel()[cell_indices]}
        )

    partial_grams = map_batches(
        items.select("vector"), compute_partial_gram, "cell bigint, value double"
    )
    gram_entries = (
        partial_grams.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    gram = np.zeros((num_dims, num_dims))
    gram.ravel()[gram_entries["cell"].to_numpy()] = gram_entries["value"].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    cumulative_energy = np.cumsum(eigenvalues[::-1].clip(min=0))
    return (
        eigenvectors[:, ::-1],
        int(np.searchsorted(cumulative_energy, LEADING_ENERGY * cumulative_energy[-1]))
        + 1,
    )


def _to_bound_vectors(
    matrix: np.ndarray, basis: np.ndarray, num_leading: int
) -> np.ndarray:
    """Reduce each row to its leading rotated components followed by its residual norm.

    The inner product of two reduced rows is an upper bound on that of the original rows.
    """
    rotated = matrix @ basis
    return np.column_stack(
        [rotated[:, :num_leading], np.linalg.norm(rotated[:, num_leading:], axis=1)]
    )


def _search_block(
    queries: pa.Table, items: pa.Table, k: int, basis: np.ndarray, num_leading: int
) -> pa.Table:
    """Return each query's top ``k`` items in one block, excluding scores below its ``floor``."""
    items = items.sort_by([("norm", "descending")])
    query_ids, item_ids = (table["vec_id"].to_numpy() for table in (queries, items))
    query_norms, item_norms = (table["norm"].to_numpy() for table in (queries, items))
    query_matrix, item_matrix = (
        _to_matrix(t["vector"].combine_chunks(), len(basis)) for t in (queries, items)
    )
    reduced_queries, reduced_items = (
        _to_bound_vectors(m, basis, num_leading) for m in (query_matrix, item_matrix)
    )
    score_floors = queries["floor"].fill_null(_NO_SCORE_FLOOR).to_numpy().copy()
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(items), _STEP_ROWS):
        norm_bounds = query_norms * item_norms[start]
        thresholds = score_floors - norm_bounds * _EPSILON
        active = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active):
            break
        upper_bounds = (
            reduced_queries[active] @ reduced_items[start : start + _STEP_ROWS].T
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        query_idx = active[rows]
        item_idx = start + columns
        scores = np.zeros(len(query_idx), np.int64)
        for chunk in arrays.slice_by_cost(
            np.full(len(query_idx), len(basis)), _MAX_CELLS_PER_BATCH
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i", query_matrix[query_idx[chunk]], item_matrix[item_idx[chunk]]
            )
        is_candidate = (scores >= score_floors[query_idx]) & (
            query_ids[query_idx] != item_ids[item_idx]
        )
        top_k = np.hstack(
            [top_k, np.stack([query_idx, item_ids[item_idx], scores])[:, is_candidate]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        score_floors[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )
