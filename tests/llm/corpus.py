"""Helpers for building small synthetic test corpora."""

import random
import re
from collections import Counter

from pyspark.sql.functions import length, lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc row words size score kept position origin place line_nos removed_lines class_id ids "
    "length start shard toxic held_out n_words _range"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate random words from a vocabulary large enough to avoid overlap between texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 7))) for _ in range(num_words)
    )


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows]
    df = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    return df.withColumn("n_chars", length("text").cast("long")).coalesce(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def make_edge_case_rows(long_words=30_000):
    """Return rows covering nulls, empty and very long texts, duplicate IDs and duplicate rows."""
    duplicate_row = (907, random_text("twice", 40), "xx", "web")
    return [
        (900, None, None, None),
        (901, "", "xx", "web"),
        (902, " \t\n\r\n", "xx", None),
        (903, "İß 中文 字 😀 é \x00 <|endoftext|>", None, "wéb"),
        (None, random_text("no id", 30), "xx", None),
        (None, None, None, None),
        (-5, random_text("long", long_words), "xx", "books"),
        (906, random_text("first", 25), "xx", "web"),
        (906, random_text("second", 35), "xx", "books"),
        duplicate_row,
        duplicate_row,
    ]


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows into a Counter of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )
