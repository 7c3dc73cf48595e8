import math
import random
from collections import Counter, defaultdict

import pytest

from mastwatch import InputError
from mastwatch.llm.language_model import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    score_documents,
    train_language_model,
)
from mastwatch.llm.queries import language_model_scores
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)

START, END = object(), object()


def tokens(text):
    return [word.encode().lower() for word in words(text)] + [END]


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            self.discounts[size] = (0, *self.estimate(Counter(counts.values())))
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(self.discount(context, c) for c in word_counts.values()),
            )
            for context, word_counts in self.followers.items()
        }

    @staticmethod
    def estimate(n):
        if not all(n[count] for count in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        discounts = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        context = ngram[:-1]
        lower_order_prob = self.probability(ngram[1:])
        if context not in self.masses:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(ngram[-1], 0),
            self.masses[context],
        )
        return (
            count - self.discount(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def make_zipf_rows(seed, num_rows):
    rng = random.Random(seed)
    vocabulary = ["The", "the", "É", "é", *map(str, range(2000))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        (n, " ".join(rng.choices(vocabulary, weights, k=n % 60)))
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("order, shard_rows", [(1, 10**6), (3, 300), (4, 5000)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_rows):
    train_rows = make_zipf_rows(1, 300) + make_edge_case_rows(long_words=2000)
    eval_rows = make_zipf_rows(2, 60) + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, train_rows))
    model = train_language_model(docs_df, str(tmp_path / "a model"), order, shard_rows)
    assert LanguageModel.load(spark, str(tmp_path / "a model")) == model
    reference = ReferenceKneserNeyModel([row[1] for row in train_rows], order)
    vocabulary = reference.followers[()]
    expected = sorted(
        (
            str(i),
            len(tokens(text)),
            sum(t in vocabulary for t in tokens(text)),
            reference.score(text),
        )
        for i, text, *_ in eval_rows
    )
    result = score_documents(
        with_conflicting_columns(documents(spark, eval_rows)), model
    ).collect()
    actual = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.score) for r in result)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_fetches_model_from_unmounted_storage_via_spark(spark, tmp_path):
    docs_df = documents(spark, make_zipf_rows(1, 100))
    local_model = train_language_model(docs_df, str(tmp_path / "model"), order=2)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    link_key = "fs.viewfs.mounttable.store.link./models"
    hadoop_conf.set(link_key, tmp_path.as_uri())
    try:
        remote_model = LanguageModel.load(spark, "viewfs://store/models/model")
        assert not remote_model.vocabulary.is_mounted
        assert collect_multiset(
            score_documents(docs_df, remote_model)
        ) == collect_multiset(score_documents(docs_df, local_model))
    finally:
        hadoop_conf.unset(link_key)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel([text for _, text in make_zipf_rows(1, 300)], 3)
    for context in [(START, START), (b"the", b"the"), (b"unseen", b"1")]:
        vocabulary = [*model.followers[()], b"unseen"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out_df = language_model_scores(spark, sample_dir).filter("held_out")
    score, base_score = held_out_df.groupBy().sum("score", "base_score").first()
    assert base_score < score < 0


def test_handles_empty_input(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    scored_df = score_documents(documents(spark, [(1, "all unknown")]), model)
    assert collect_multiset(scored_df, "n_tokens", "n_known", "score") == {
        (3, 0, 0.0): 1
    }
    assert score_documents(documents(spark, []), model).collect() == []
    with pytest.raises(InputError, match="not empty"):
        train_language_model(documents(spark, []), str(tmp_path))
