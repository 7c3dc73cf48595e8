"""Strict parsing and serialization of single CSV lines.

Spark's CSV reader silently repairs bad quoting and applies one schema to all files by position.
Export layouts vary between files, and malformed lines must be rejected with a reason, so lines are
read as text and split with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers prevent regex recursion, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_RAW_FIELD_PATTERN = rf"\G({_FIELD_PATTERN}),"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")[^"]*+|[^,]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed.

    Only lines containing an escaped (doubled) quote need per-field unquoting.
    """

    def extract_fields(pattern: str) -> Column:
        return regexp_extract_all(concat(line, lit(",")), lit(pattern), 1)

    return (
        when(~line.contains('"'), split(line, ","))
        .when(~line.rlike(_VALID_LINE_PATTERN), None)
        .when(~line.contains('""'), extract_fields(_FIELD_CONTENT_PATTERN))
        .otherwise(transform(extract_fields(_RAW_FIELD_PATTERN), _unquote))
    )


def join_fields(fields: Column) -> Column:
    """Serialize an array of strings as a CSV line, writing nulls as empty fields."""

    def format_field(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return coalesce(when(field.rlike(r'[",\r\n]'), quoted), field, lit(""))

    return array_join(transform(fields, format_field), ",")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
