import numpy as np
import pyarrow as pa
import pytest

from mastwatch.llm import language_id
from mastwatch.llm.language_id import identify_languages, train_language_filters
from mastwatch.llm.queries import document_languages
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Synthetic languages, more than fit in a one-byte bitmask. Adjacent alphabets overlap by half.
ALPHABETS = {
    f"l{n:02d}": "abcdefghijklmnopqrstuvαβγδежзи中文字"[3 * n : 3 * n + 6]
    for n in range(10)
}


def make_language_rows(start_id, num_rows, num_words):
    languages = list(ALPHABETS)
    ids = range(start_id, start_id + num_rows)
    return [
        (n, random_text(n, num_words, ALPHABETS[languages[n % 10]]), languages[n % 10])
        for n in ids
    ]


@pytest.fixture(scope="module")
def filters(spark):
    rows = make_language_rows(0, 100, 200) + [
        (900, None, "l00"),
        (901, "123", "digits"),
        (None, "abc", None),
    ]
    return train_language_filters(with_conflicting_columns(documents(spark, rows)))


def test_identifies_unseen_texts_case_insensitively(spark, filters):
    rows = [
        (n, text.upper(), lang) for n, text, lang in make_language_rows(1000, 50, 6)
    ]
    predictions_df = identify_languages(documents(spark, rows), filters)
    assert filters.languages == list(ALPHABETS)
    assert set(collect_multiset(predictions_df, "doc_id", "lang_pred")) == {
        (n, lang) for n, _, lang in rows
    }


def test_prediction_uses_full_text(spark, filters):
    text = f"{random_text(1, 80_000, ALPHABETS['l00'])} {random_text(2, 100_000, ALPHABETS['l05'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), filters).first().lang_pred
        == "l05"
    )


def test_held_out_accuracy(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98


def test_filters_have_no_false_negatives_and_accurate_false_positive_rates():
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 206_000)
    entries = pa.table(
        {"lang": ["big"] * 5000 + ["small"] * 1000, "ngram": hashes[:6000]}
    )
    filters = language_id._build_filters(entries)
    hits = filters.hits(hashes.view(np.uint64), np.array([0, 5000, 6000, 206_000]))
    assert (hits[0, 0], hits[1, 1]) == (5000, 1000)
    assert hits[2] / 200_000 == pytest.approx(filters.false_positive_rates, abs=1e-3)


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "a", "ab, cd!", "", "??", "xyz"]
    per_text_ngrams = [
        list(language_id._hash_ngrams(pa.array([text]))) for text in texts
    ]
    for size_index, (ngrams, offsets) in enumerate(
        language_id._hash_ngrams(pa.array(texts))
    ):
        assert [list(part) for part in np.split(ngrams, offsets[1:-1])] == [
            list(ngrams_by_size[size_index][0]) for ngrams_by_size in per_text_ngrams
        ]


def test_handles_edge_case_rows(spark, filters):
    docs_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "12 + 3 😀")])
    )
    predictions = identify_languages(docs_df, filters).collect()
    undetermined = {(r.doc_id, r.score) for r in predictions if r.lang_pred == "und"}
    assert undetermined == {(n, 0.0) for n in (1, 900, 901, 902, None)}
    assert len(predictions) == 12 and all(0 <= row.score <= 1 for row in predictions)


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    predictions_df = identify_languages(docs_df, train_language_filters(docs_df))
    assert collect_multiset(predictions_df, "lang_pred", "score") == {("a", 0.0): 2}


def test_handles_empty_input(spark):
    empty_filters = train_language_filters(documents(spark, []))
    assert collect_multiset(
        identify_languages(documents(spark, [(1, "text")]), empty_filters)
    ) == {(1, "und", 0.0): 1}
    assert identify_languages(documents(spark, []), empty_filters).collect() == []
