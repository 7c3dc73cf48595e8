"""Helpers for composing column expressions and DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, from_json, inline, lit, stack, when
from pyspark.sql.types import ArrayType, StructType


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def holds(condition: Column) -> Column:
    """Return the condition with null coalesced to false."""
    return coalesce(condition, lit(False))


def case_by_key(key: Column, cases: Mapping[object, object]) -> Column:
    """Build a CASE expression that maps ``key`` through ``cases``; null if nothing matches."""
    (first_value, first_result), *remaining_cases = cases.items()
    case_expr = when(key == first_value, first_result)
    for value, result in remaining_cases:
        case_expr = case_expr.when(key == value, result)
    return case_expr


def stack_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def cross_join_values(table: DataFrame, **values: Sequence[object]) -> DataFrame:
    """Cross join ``table`` with small lists of literals, adding one column per keyword argument."""
    for name, literals in values.items():
        table = table.withColumn(name, explode(lit(list(literals))))
    return table


def create_value_grid(spark: SparkSession, **values: Sequence[object]) -> DataFrame:
    """Create a DataFrame from the Cartesian product of small lists of literals."""
    return cross_join_values(spark.range(1, numPartitions=1), **values).drop("id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame of string and numeric literals without using Python workers."""
    schema = StructType.fromDDL(columns)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return create_value_grid(spark).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one from ``createDataFrame``."""
    return (
        spark.range(1)
        .filter("false")
        .select(lit(None).cast(schema).alias("r"))
        .select("r.*")
    )


def sum_with_zero_fill(
    df: DataFrame, groups_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Sum ``columns`` grouped by the columns of ``groups_df``, returning 0 for empty groups."""
    sum_exprs = (coalesce(F.sum(name), lit(0)).alias(name) for name in columns)
    return stack_tables([df, groups_df]).groupBy(*groups_df.columns).agg(*sum_exprs)


def with_columns_once(table: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines a column's expression into every downstream filter
    that references it. Generator output is not inlined.
    """
    renames = {f"_new_{name}": name for name in columns if name in table.columns}
    aliases = [f"_new_{name}" if name in table.columns else name for name in columns]
    result_df = table.select("*", stack(lit(1), *columns.values()).alias(*aliases))
    return (
        result_df.drop(*renames.values()).withColumnsRenamed(renames)
        if renames
        else result_df
    )
