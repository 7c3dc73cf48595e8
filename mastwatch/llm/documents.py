"""Column expressions for document DataFrames with ``doc_id`` and ``text`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from mastwatch.validation import require_columns

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"

KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, digest: bigint>"


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def document_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by id, nulls last. Rows with the same id and text share a key.
    """
    digest = xxhash64(col("text").cast("string")).alias("digest")
    return struct(isnull("doc_id").alias("no_id"), document_id(), digest).alias("doc")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(document_id(), document_text())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key, the ``text`` and a ``row`` struct holding all input columns."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(document_key(), document_text(), struct("*").alias("row"))


def from_keyed_rows(keyed_df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct, using the top-level ``text`` and recomputing any ``n_chars``."""
    row = col("row").withField("text", col("text"))
    row_schema = keyed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        row = row.withField(
            "n_chars", length("text").cast(row_schema["n_chars"].dataType)
        )
    return keyed_df.select(row.alias("row")).select("row.*")


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` or its loops reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact beyond 53 bits."""
    return call_function("div", dividend, lit(divisor))
