"""Validation checks that make a job fail fast on invalid input."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when a required input is missing or incomplete."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`InputError` listing every missing required column."""
    existing_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in columns if column.lower() not in existing_columns
    ]
    if missing_columns:
        raise InputError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
