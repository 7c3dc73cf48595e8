import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from mastwatch.llm import mixing
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)

ROWS = [
    *(
        (n, random_text(n, 5 + n % 90), "xx", ["web", "web", "Zine", "news"][n % 4])
        for n in range(200)
    ),
    (500, " leading\tand  trailing\n", "xx", "Appendix"),
    (501, None, "xx", "void"),
    *make_edge_case_rows(long_words=3000),
]


def brute_force_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [s for s in weights if scale * weights[s] > 3 * sizes[s]]
        if not capped:
            return sizes, targets | {s: scale * weight for s, weight in weights.items()}
        targets |= {s: 3 * sizes[s] for s in capped}
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def plan(docs):
    weights = mixing.assign_cyclic_weights(docs, (5, 2, 1))
    return mixing.plan_mixture(docs, weights, block_words=16, shard_blocks=100)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def mixture(docs):
    return plan(docs)


def test_sources_meet_targets_with_at_most_3x_upsampling(mixture):
    sizes, targets = brute_force_targets(ROWS)
    result = mixing.count_sampled_words(mixture).collect()
    sampled_words = Counter()
    assert Counter((r.doc_id, r.size) for r in result) == Counter(
        (row[0], len(words(row[1]))) for row in ROWS
    )
    for row in result:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert sampled_words["Appendix"] == 9


def test_mixture_is_independent_of_row_order_and_partitioning(spark, mixture):
    rerun = plan(documents(spark, ROWS[::-1], partitions=1))
    assert collect_multiset(rerun.spans) == collect_multiset(mixture.spans)


def test_shards_are_full_and_match_source_weights(docs, mixture):
    blocks = mixing.build_mixed_blocks(docs, mixture).collect()
    sizes, targets = brute_force_targets(ROWS)
    assert sorted(100 * b.shard + b.slot for b in blocks) == list(range(len(blocks)))
    lengths = Counter(len(words(b.text)) for b in blocks)
    assert max(lengths) == 16 and len(blocks) - lengths[16] <= 3 * len(targets)
    for shard in range(len(blocks) // 100):
        source_counts = Counter(b.source for b in blocks if b.shard == shard)
        assert all(
            abs(source_counts[s] - 100 * targets[s] / sizes.total()) < 20
            for s in targets
        )


def test_mixed_documents_contain_sampled_words(docs, mixture):
    mixed_df = mixing.build_mixed_documents(docs, mixture)
    assert mixed_df.dtypes == docs.dtypes
    actual_counts = Counter()
    planned_counts = Counter()
    rows = mixed_df.collect()
    for row in rows:
        original_words = {
            word for r in ROWS if r[0] == row.doc_id for word in words(r[1])
        }
        assert set(words(row.text)) <= original_words
        assert (row.n_chars, row["size"]) == (len(row.text), "own size")
        actual_counts[row.doc_id] += len(words(row.text))
    for row in mixing.count_sampled_words(mixture).collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == planned_counts
    assert [row.text for row in rows if row.doc_id == 500] == [
        " leading\tand  trailing\n"
    ] * 3


def test_block_join_uses_no_python_udf_or_broadcast(mixture, capsys):
    mixture.spans.explain()
    assert not re.search("Broadcast|Python|Arrow|Pandas", capsys.readouterr().out)


def test_source_without_weight_is_not_sampled(spark):
    docs = documents(
        spark, [(1, "a b", "xx", "kept"), (2, random_text(2, 50), "xx", "unlisted")]
    )
    weights = spark.createDataFrame([("kept", 1.0)], "source string, weight double")
    sampled_df = mixing.count_sampled_words(mixing.plan_mixture(docs, weights))
    assert collect_multiset(sampled_df, "doc_id", "target", "taken") == {
        (1, 6.0, 6): 1,
        (2, 0.0, 0): 1,
    }


def test_permutations_are_bijections_that_depend_on_the_key(spark):
    def collect_permutation(size, key):
        permuted_id = mixing.permute(col("id"), lit(size), lit(key))
        return [
            row[0]
            for row in spark.range(size, numPartitions=1).select(permuted_id).collect()
        ]

    for size in (1, 2, 7, 1000):
        assert sorted(collect_permutation(size, 3)) == list(range(size))
    assert (
        sum(
            a == b
            for a, b in zip(collect_permutation(1000, 3), collect_permutation(1000, 4))
        )
        < 10
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    mixture = plan(docs)
    assert mixing.count_sampled_words(mixture).collect() == []
    assert mixing.build_mixed_documents(docs, mixture).collect() == []
