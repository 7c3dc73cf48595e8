import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm import jaccard_join
from mastwatch.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from mastwatch.llm.minhash import SimilarityConfig, least_matches
from mastwatch.llm.texts import hash_words
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)


def brute_force_jaccard_clusters(rows):
    def make_shingles(tokens):
        return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}

    shingles = {
        doc_id: make_shingles(words(text)) for doc_id, text in rows if words(text)
    }
    link_counts, clusters = Counter(), {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if 5 * overlap >= 4 * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts.update([left_id, right_id])
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id, _ in rows
    )


def make_near_duplicate_texts():
    """Build clusters straddling the threshold, a pair exactly at it, a chain and exact duplicates."""
    rng, texts = random.Random(3), []
    for cluster_id, size in enumerate([90, 12, 5, 3, 2, 2, 2]):
        for _ in range(size):
            tokens = words(random_text(cluster_id, 110))
            for _ in range(rng.randint(0, 3)):
                tokens[rng.randrange(110)] = random_text(rng.random(), 1)
            texts.append(" ".join(tokens))
    chain = words(random_text("chain", 400))
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        random_text("edge", 44),
        random_text("edge", 54),
        random_text("edge", 55),
        *["too short"] * 30,
        "too",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_texts", [512, 8])
def test_matches_brute_force_regardless_of_block_size(spark, monkeypatch, block_texts):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block_texts)
    rows = make_near_duplicate_texts()
    assert collect_multiset(
        find_similarity_classes(documents(spark, rows))
    ) == brute_force_jaccard_clusters(rows)


def mutate_text(original, seed, num_edits):
    rng, tokens = random.Random(seed), words(original)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


def test_cliques_and_their_neighbours_match_brute_force(spark, monkeypatch):
    """Cover two similar clusters, each with exact duplicates and variants spanning the threshold."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 32)
    base_text = random_text("family", 300)
    texts = [
        mutate_text(original, 1000 * cluster_id + n, num_edits)
        for cluster_id, original in enumerate(
            [base_text, mutate_text(base_text, -1, 5)]
        )
        for n, num_edits in enumerate([0, 0, *[1] * 70, *range(2, 14), *range(2, 14)])
    ]
    rows = list(enumerate(texts + texts[::7]))
    assert collect_multiset(
        find_similarity_classes(documents(spark, rows))
    ) == brute_force_jaccard_clusters(rows)


def test_large_near_duplicate_clique_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_contenders = jaccard_join._contenders

    def contenders_spy(candidates_df, similarity):
        candidate_counts.append(candidates_df.count())
        return original_contenders(candidates_df, similarity)

    monkeypatch.setattr(jaccard_join, "_contenders", contenders_spy)
    template = random_text("template", 120)
    num_docs = 3000
    rows = [(n, f"{template} visitor{n}") for n in range(num_docs)]
    clusters_df = find_similarity_classes(documents(spark, rows))
    assert collect_multiset(clusters_df, "class_id", "n_links") == {
        (0, num_docs - 1): num_docs
    }
    assert candidate_counts == [0]


def test_sample_corpus_matches_brute_force(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert collect_multiset(
        find_similarity_classes(docs_df)
    ) == brute_force_jaccard_clusters(docs_df.select("doc_id", "text").collect())


def test_pruning_threshold_matches_posterior():
    grid = np.linspace(0, 1, 200_001)

    def posterior(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for num_hashes in (32, 64, 128):
        min_matches = least_matches(num_hashes, 0.8, 1e-7)
        assert (
            posterior(min_matches - 1, num_hashes)
            < 1e-7
            <= posterior(min_matches, num_hashes)
        )


def test_signatures_estimate_jaccard_similarity_and_prune_dissimilar_pairs():
    similarity = SimilarityConfig()
    texts = pa.array(
        [random_text(n, length) for n in range(300) for length in (104, 84, 34)]
    )
    signatures = similarity.signatures(*similarity.shingles(*hash_words(texts)))
    base_indices = np.arange(0, 900, 3)
    minhashes = signatures.view(np.uint16)
    estimates = (minhashes[base_indices] == minhashes[base_indices + 1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.15)
    assert len(similarity.plausible(signatures, base_indices, base_indices + 1)) == 300
    assert len(similarity.plausible(signatures, base_indices, base_indices + 2)) == 0


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (950, make_edge_case_rows()[6][1] + " more"),
        (951, random_text("no id", 30)),
        (952, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + extra_rows)
    )
    expected_linked = {
        (-5, -5, 1): 1,
        (950, -5, 1): 1,
        (None, 951, 1): 1,
        (951, 951, 1): 1,
    }
    clusters = collect_multiset(find_similarity_classes(docs_df))
    assert (
        clusters.total() == 14
        and clusters[None, None, 0] == 1
        and clusters[906, 906, 0] == 2
    )
    assert {row: n for row, n in clusters.items() if row[2]} == expected_linked | {
        (907, 907, 1): 2
    }
    expected_rows = [
        row for row in make_edge_case_rows()[:-1] if row[1] != random_text("no id", 30)
    ] + extra_rows[1:]
    assert collect_multiset(drop_near_duplicates(docs_df)) == collect_multiset(
        with_conflicting_columns(documents(spark, expected_rows))
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
