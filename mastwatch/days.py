"""Helpers for inspecting and filtering DataFrames by run day and time range."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def run_days(df: DataFrame) -> DataFrame:
    """Return the distinct ``run_day`` values."""
    return df.select("run_day").distinct()


def list_days(df: DataFrame, column: str = "run_day") -> list[date]:
    """Return a column's distinct non-null dates, sorted. Low cardinality makes collecting safe."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def time_range_filter(df: DataFrame) -> Column:
    """Build a pushdown predicate that limits ``kpi_time`` to its min/max range in ``df``."""
    bounds = df.agg(
        F.min("kpi_time").cast("string"), F.max("kpi_time").cast("string")
    ).first()
    return col("kpi_time").between(
        *(lit(bound).cast("timestamp_ntz") for bound in bounds)
    )


def get_last_run_day(df: DataFrame) -> date | None:
    """Return the latest ``run_day``, or ``None`` if there are no rows."""
    return df.agg(F.max("run_day")).first()[0]


def split_at_last_run_day(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows before the latest ``run_day`` and the rows on that day."""
    last_day = lit(get_last_run_day(df))
    return df.filter(col("run_day") < last_day), df.filter(col("run_day") == last_day)
