"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from mastwatch.sql_definitions import sql_definition, with_shared_ctes
from tests.builders import SCHEMAS


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement in DuckDB with the shared CTEs in scope and return its sorted rows."""
    return _to_sorted_tuples(run_duckdb(with_shared_ctes(statement), data_dir))


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order, selecting only ``columns`` if given."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def assert_matches_definition(result_df, query, data_dir: str) -> None:
    """Assert that the schema and rows match the query's SQL, comparing doubles to nine digits."""
    actual = result_df.toArrow()
    expected = run_duckdb(sql_definition(query), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows, data_dir
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{data_dir}: {actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
