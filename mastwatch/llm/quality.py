"""Quality rules in a short-circuit cascade, ordered by what each rejects for its cost.

A document leaves the cascade at the first rule that rejects it, so later rules cost it nothing.
The order decides the speed and which rule is named, never whether a document is kept. All of it
is built-in SQL functions in one scan, without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    reflect,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.functions.compose import holds, with_columns_once
from mastwatch.llm.documents import WORD, to_keyed_rows, let, split_words

REPEAT_WINDOW = 8


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]++", ""))


def _lines_with_words(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeat_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once. Windows are hashed."""

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            neighbours = (get(ordered, place + step)["hash"] for step in (-1, 1))
            return window["hash"].isin(*neighbours)

        return sort_array(F.filter(ordered, has_twin)["start"])

    def words_covered(starts: Column) -> Column:
        def added(start: Column, place: Column) -> Column:
            return least(start - get(starts, place - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, added), lit(0), lambda total, more: total + more
        )

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        covered = let(let(sort_array(windows), repeated_starts), words_covered)
        return when(_count_duplicates(hashes) > 0, covered).otherwise(0)

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    return when(size(words) > REPEAT_WINDOW, let(hashes, count)).otherwise(0)


def _metric_columns() -> dict[str, Column]:
    """What a rule may ask about a document. Each is computed only if and where it is asked."""
    text, words = col("text"), col("words")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": _count_characters(text, r"#*$%&|<>"),
        "n_letters": _count_characters(text, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_lines": size(_lines_with_words(text)),
        "n_dup_lines": let(_lines_with_words(text), _count_duplicates),
        "n_repeat_words": _count_repeat_words(words),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


@dataclass(frozen=True)
class Rule:
    """``rejects`` gets ``text``, ``words`` and the counts by name. Null does not reject."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("echoed_words", lambda m: 100 * m["n_echo_words"] > 30 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("mostly_capitals", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("tiny_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    Rule("huge_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its time per document, and the share it rejects of those that reach it."""

    rule: Rule
    nanoseconds: float
    selectivity: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[CascadeStep]:
    """Time all rules on a uniform sample of about ``sample_rows`` documents, and order them.

    Each next rule is the one with the most rejections per cost among the documents that are
    left, so a rule that only repeats an earlier one goes to the back. Ties go to the cheaper
    rule, then to the one given first; without documents the given order stays.
    """
    sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed)
    measures = _metric_columns()
    trials = array(*(_timed_predicate(rule.rejects(measures)) for rule in rules))
    tried = with_columns_once(_with_words(sample), {"trials": trials})
    spent = [
        F.sum(expr(f"trials[{n}].ended - trials[{n}].began")) for n in range(len(rules))
    ]
    left = (
        tried.groupBy(col("trials.rejected").alias("rejected"))
        .agg(F.count("*").alias("docs"), array(*spent).alias("spent"))
        .collect()
    )
    sampled = max(sum(outcome.docs for outcome in left), 1)
    cost = {
        n: max(sum(o.spent[n] for o in left) / sampled, 1.0) for n in range(len(rules))
    }
    steps = []
    while cost:
        reaching = max(sum(outcome.docs for outcome in left), 1)
        share = {n: sum(o.docs for o in left if o.rejected[n]) / reaching for n in cost}
        best = max(cost, key=lambda n: (share[n] / cost[n], -cost[n]))
        steps.append(CascadeStep(rules[best], cost.pop(best), share[best]))
        left = [outcome for outcome in left if not outcome.rejected[best]]
    return steps


def _timed_predicate(rejects: Column) -> Column:
    """A verdict between two readings of the executor's clock.

    Inside a condition, the rule's work cannot be shared with other rules or moved ahead.
    """
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    verdict = when(clock.isNotNull(), holds(rejects))
    return struct(clock.alias("began"), verdict.alias("rejected"), clock.alias("ended"))


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """For each row: ``doc_id``, the counts named in ``report``, ``kept`` and ``rejected_by``.

    Reported counts are computed for every document, the others only for those that reach a rule
    that needs them. A null text is an empty one: all its counts are 0. Texts of any length are
    read whole. Each row is judged alone, so null ids and repeated rows keep their own rows, and
    an empty table gives an empty result. Other columns are not read, whatever their names.
    """
    return _run(docs, cascade, report).select(
        "doc.doc_id", *report, isnull("rejected_by").alias("kept"), "rejected_by"
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns as they were."""
    judged = _run(docs, plan_cascade(docs, rules), report=())
    return judged.filter(isnull("rejected_by")).select("row.*")


def _with_words(docs: DataFrame) -> DataFrame:
    return with_columns_once(to_keyed_rows(docs), {"words": split_words(col("text"))})


def _run(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str]
) -> DataFrame:
    table, measures = _with_words(docs), _metric_columns()
    if report:
        table = with_columns_once(table, {name: measures[name] for name in report})
        measures |= {name: col(name) for name in report}
    verdict = when(lit(False), "")
    for step in cascade:
        verdict = verdict.when(step.rule.rejects(measures), step.rule.name)
    return with_columns_once(table, {"rejected_by": verdict})
