import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.queries import toxicity_scores
from mastwatch.llm.segments import ExtremeValues, maximal_segments
from mastwatch.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
TOXIC_TEXT = "zorgle Wuxty, zorgle vyzzt"


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    if not any(score > 0 for score in scores):
        return []
    start, end = max(
        spans, key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1])
    )
    best_segment = (offset + start, offset + end - 1, sum(scores[start:end]))
    left_segments = brute_force_segments(scores[:start], offset)
    return [
        *left_segments,
        best_segment,
        *brute_force_segments(scores[end:], offset + end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    peaks = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(peaks, -2) == brute_force_segments(scores)


def test_false_positive_rate_matches_significance_level():
    rng, segment_scores = np.random.default_rng(2), []
    for _ in range(2000):
        positions = np.flatnonzero(rng.random(1000) < 0.003)
        peaks = zip(positions, 2 + rng.exponential(1.5, len(positions)))
        segment_scores.append(
            [segment.score for segment in maximal_segments(peaks, -1.0)]
        )
    distribution = ExtremeValues.fit(
        np.concatenate(segment_scores), 2000 * 1000, floor=2
    )
    max_scores = np.array([max(scores) for scores in segment_scores if scores])
    assert (
        distribution.surprise(max_scores, 1000) > -np.log(0.05)
    ).sum() == pytest.approx(100, rel=0.3)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{random_text(n, 50)} {TOXIC_TEXT * (n % 10 == 0)} {random_text(-n, 30)}")
        for n in range(1, 400)
    ]
    label_rows = [(n, int(n % 10 == 0)) for n, _ in rows]
    edge_case_labels = [
        (900, 0),
        (901, 0),
        (906, None),
        (907, 0),
        (907, 0),
        (None, 1),
        (12345, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    return train_toxicity(docs, labels(spark, label_rows + edge_case_labels))


def test_passage_offsets_are_correct_at_start_and_end_of_long_text(spark, model):
    text = f"é😀 {TOXIC_TEXT} {random_text('between', 200_000)} {TOXIC_TEXT.upper()}"
    (result,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [text[p.start : p.end] for p in result.passages] == [
        TOXIC_TEXT,
        TOXIC_TEXT.upper(),
    ]
    assert result.score > 0.9


def test_unseen_word_forms_are_detected_by_stem(spark, model):
    docs = documents(spark, [(1, f"{random_text('new', 20)} zorgling wuxtiest vyzzed")])
    assert score_toxicity(docs, model).first().score > 0.5


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    results = score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    ).collect()
    assert [row.doc_id for row in results] == [row[0] for row in make_edge_case_rows()]
    assert all(0 <= row.score < 0.1 and row.passages == [] for row in results)


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions_df = (
        toxicity_scores(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    confusion = collect_multiset(predictions_df, "toxic", "predicted")
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])
    # Some low-quality documents inherit a toxic label but retain none of the original words.
    high_quality_confusion = collect_multiset(
        predictions_df.filter("quality = 1"), "toxic", "predicted"
    )
    assert high_quality_confusion[1, 1] >= 0.95 * (
        high_quality_confusion[1, 1] + high_quality_confusion[1, 0]
    )


def test_empty_tables(spark):
    empty_model = train_toxicity(documents(spark, []), labels(spark, []))
    assert collect_multiset(
        score_toxicity(documents(spark, [(1, TOXIC_TEXT)]), empty_model)
    ) == {(1, 0.0, ()): 1}
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
