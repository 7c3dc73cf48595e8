import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm import inner_product_search
from mastwatch.llm.inner_product_search import top_inner_products
from mastwatch.llm.queries import nearest_vectors
from tests.llm.corpus import collect_multiset, with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(queries, items, k):
    top_k = Counter()
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in items
            if i != query_id
        ]
        top_k.update(
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        )
    return top_k


@pytest.mark.parametrize("blocks", [{}, {"block_items": 150, "block_queries": 20}])
def test_matches_brute_force_with_skewed_norms_and_many_ties(spark, blocks):
    rng = random.Random(5)
    scales = [rng.choice([1, 3, 50, 10**7]) for _ in range(400)]
    vectors = [[rng.randint(-s, s) // (1 + d) for d in range(12)] for s in scales]
    items = list(enumerate([*vectors, *[[10**7] * 12] * 200, [0] * 12]))
    result_df = top_inner_products(
        table(spark, items[::10]), table(spark, items), 5, **blocks
    )
    assert collect_multiset(result_df) == brute_force_top_k(items[::10], items, 5)


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4000, 16)) * 1000 / np.arange(1, 17)).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    items = pa.table({"vec_id": range(4000), "vector": list(vectors), "norm": norms})
    queries = items[:50].append_column("floor", pa.nulls(50, pa.int64()))
    product_counts, original_einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda *args: product_counts.append(len(args[1])) or original_einsum(*args),
    )
    assert (
        len(inner_product_search._search_block(queries, items, 5, np.eye(16), 4)) == 250
    )
    assert sum(product_counts) < 0.1 * 50 * 4000


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [1, None]), (7, [2**40, 1])]
    df = table(spark, valid_rows + invalid_rows + valid_rows[:1])
    assert collect_multiset(
        top_inner_products(df, df, 5, block_items=2)
    ) == brute_force_top_k(valid_rows, valid_rows, 5)


def test_embeddings_are_floored_and_must_be_finite(spark, tmp_path):
    rows = [
        (0, [1.0]),
        (1, [-0.001]),
        (2, [float("nan")]),
        (50, [float("-inf")]),
        (3, [None]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_multiset(nearest_vectors(spark, str(tmp_path))) == {
        (0, 1, 1, -256): 1
    }


def test_handles_empty_input(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, non_empty_df, 5).collect() == []
