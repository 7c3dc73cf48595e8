import random
import re
from collections import Counter

from pyspark.sql.functions import aggregate, length, lit, md5, raise_error, sequence

from mastwatch.llm import quality
from mastwatch.llm.quality import Rule, CascadeStep
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
    words,
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def brute_force_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_steps(rules):
    return [CascadeStep(rule, 1, 0) for rule in rules]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "a\n", "\n", "<#\t", "😀 "]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 7], k=n))) for n in range(120)
    ] + make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    quality_df = quality.evaluate_quality(docs, quality.plan_cascade(docs), COUNTS)
    expected = Counter((row[0], *brute_force_counts(row[1])) for row in rows)
    assert collect_multiset(quality_df, "doc_id", *COUNTS) == expected


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, deliberately degraded to trigger each rule.
    clean_text = random_text(1, 40)
    texts = {
        None: random_text(1, 20),
        "too_short": random_text(1, 19),
        "repeated_passages": f"{random_text(2, 8)} {random_text(3, 37)} {random_text(2, 8)}",
        "repeated_lines": "\n".join([random_text(4, 80), *["menu"] * 5]),
        "echoed_words": " ".join(f"{word} {word}" for word in words(clean_text)),
        "many_symbols": clean_text + " #*$%&",
        "mostly_capitals": clean_text.upper(),
        "few_letters": random_text(1, 40, "0123456789"),
        "tiny_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "huge_words": " ".join(word * 6 for word in words(clean_text)),
    }
    docs = documents(spark, list(enumerate(texts.values())))
    quality_df = quality.evaluate_quality(docs, make_steps(quality.DEFAULT_RULES))
    assert collect_multiset(quality_df) == Counter(
        (n, name is None, name) for n, name in enumerate(texts)
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_expensive(condition):
        repeated_hash = aggregate(
            sequence(lit(1), lit(2000)), "text", lambda acc, _: md5(acc)
        )
        return (length(repeated_hash) > 0) & condition

    rules = [
        Rule("never", lambda m: m["n_words"] < 0),
        Rule("slow", lambda m: make_expensive(m["n_words"] <= 60)),
        Rule("fast", lambda m: m["n_words"] <= 50),
    ]
    cascade = quality.plan_cascade(
        documents(spark, [(n, "a " * n) for n in range(1, 101)]), rules
    )
    actual = [(step.rule.name, step.selectivity) for step in cascade]
    assert actual == [("fast", 0.5), ("slow", 0.2), ("never", 0.0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    raising_rule = Rule("trap", lambda m: raise_error(m["text"]).cast("boolean"))
    quality_df = quality.evaluate_quality(
        documents(spark, [(1, "short")]),
        make_steps([quality.BASE_RULES[0], raising_rule]),
    )
    assert collect_multiset(quality_df) == {(1, False, "too_short"): 1}


def test_filter_returns_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert collect_multiset(quality.drop_low_quality(docs)) == collect_multiset(
        docs.filter("n_chars > 100")
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert [step.rule for step in quality.plan_cascade(docs)] == list(
        quality.DEFAULT_RULES
    )
    assert quality.drop_low_quality(docs).collect() == []
