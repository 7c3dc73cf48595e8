import random
from collections import Counter

import pytest

from mastwatch.llm.line_dedup import EditDistanceBound, dedup_lines, drop_repeated_lines
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_unit in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_unit in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_unit != right_unit),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_line_dedup(texts, bound):
    def is_near_duplicate(left, right):
        if (
            min(len(left), len(right)) < bound.min_length
            or abs(len(left) - len(right)) > bound.edits
        ):
            return left == right
        return levenshtein(left, right) <= bound.edits

    seen = []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            units = words(line) if bound.unit == "word" else line
            if not words(line) or not any(
                is_near_duplicate(units, seen_units) for seen_units in seen
            ):
                retained_lines.append(line)
            seen += [units] if words(line) else []
        yield "\n".join(retained_lines)


def make_mutated_texts(separator):
    """Generate texts by applying up to three random edits to base lines over a small alphabet."""
    rng = random.Random(7)
    alphabet = ["a", "b", "é", "d", "e", "😀"]
    base_lines = [
        rng.choices(alphabet, k=length) for length in [*range(26), *range(5, 26)]
    ]

    def make_line():
        units = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(units))
            units[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        return separator.join(units)

    return ["\n".join(make_line() for _ in range(rng.randint(1, 6))) for _ in range(70)]


@pytest.mark.parametrize(
    "bound",
    [
        EditDistanceBound(),
        EditDistanceBound(0),
        EditDistanceBound(1, "character", 3),
        EditDistanceBound(2, "character"),
    ],
)
def test_matches_brute_force(spark, bound):
    texts = make_mutated_texts(" " if bound.unit == "word" else "")
    result_df = dedup_lines(documents(spark, list(enumerate(texts))[::-1]), bound)
    assert collect_multiset(result_df, "doc_id", "text") == Counter(
        enumerate(brute_force_line_dedup(texts, bound))
    )


def test_keeps_only_first_occurrence_of_boilerplate_line(spark):
    rows = [
        (n, f"posted by user{n} in the forum\n{random_text(n, 9)}") for n in range(2000)
    ]
    result_df = dedup_lines(documents(spark, rows))
    assert collect_multiset(result_df, "n_lines", "removed_lines") == {
        (2, ()): 1,
        (2, (0,)): 1999,
    }


def test_handles_edge_case_rows(spark):
    long_line = make_edge_case_rows()[6][1]
    extra_rows = [
        (950, "new " + long_line),
        (951, f"{random_text('no id', 30)}\n\n{random_text('twice', 40)}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + extra_rows)
    )
    unchanged_rows = [
        row for row in make_edge_case_rows() if row[1] != random_text("no id", 30)
    ]
    expected_df = documents(
        spark, [*unchanged_rows, (951, random_text("no id", 30) + "\n")]
    )
    assert collect_multiset(drop_repeated_lines(docs_df)) == collect_multiset(
        with_conflicting_columns(expected_df)
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_rejects_bound_that_would_match_any_two_short_lines():
    with pytest.raises(ValueError):
        EditDistanceBound(edits=2, min_length=2)
