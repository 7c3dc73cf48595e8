"""Parse data lines into records, resolving fields by name against each file's header."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    array_position,
    col,
    expr,
    flatten,
    get,
    lit,
    map_from_arrays,
    size,
    transform,
    transform_values,
    when,
)

from mastwatch.config import ISO_TIME_FORMAT
from mastwatch.functions.cells import null_if_missing
from mastwatch.functions.compose import all_of, holds, stack_tables, with_columns_once
from mastwatch.functions.csv_fields import split_fields
from mastwatch.functions.times import parse_time
from mastwatch.sources.deliveries import Delivery

QUARANTINE_COLUMNS = (
    "file_id",
    "line_no",
    "run_day",
    "file_name",
    "reason",
    "line_text",
)


@dataclass(frozen=True)
class Layout:
    """The columns to extract from a kind of file.

    Attributes:
        required: Maps each column to its accepted header names. A file must have exactly one.
        optional: Maps each column to its header name. The column is null in files without it.
        time_format: Timestamp format of the ``kpi_time`` column, if present.
        checks: Maps each additional rejection reason to the condition that triggers it.
    """

    required: Mapping[str, tuple[str, ...]]
    optional: Mapping[str, str] = field(default_factory=dict)
    time_format: str = ISO_TIME_FORMAT
    checks: Mapping[str, Column] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, tuple[str, ...]]:
        return {
            **self.required,
            **{column: (name,) for column, name in self.optional.items()},
        }

    def names_for(self, column: str, header: Column) -> Column:
        """Return the accepted names for a required column that appear in the header array."""
        return array_intersect(header, lit(list(self.required[column])))

    def fits(self, header: Column) -> Column:
        """Return whether the header array has exactly one name per required column. Never null."""
        return holds(
            all_of(size(self.names_for(c, header)) == 1 for c in self.required)
        )


def parse_records(delivery: Delivery, layout: Layout) -> DataFrame:
    """Parse each data line into one row, with ``reason`` and ``line_text`` set if it is rejected.

    A record has the layout's columns, ``<column>_header`` with the matched header name for each
    required column, and an ``other_fields`` map for columns that are not in the layout.
    Missing values are null. For duplicate header names, the first occurrence is used.

    The reason is the first match among ``no_header``, ``bad_quotes``, ``too_many_fields``,
    ``bad_time`` and the layout's checks. A malformed line never affects other lines. A skipped
    file produces one row with its reason and line number 0.
    """
    cells = {"_cells": split_fields(col("line_text"))}
    df = with_columns_once(delivery.data_lines(_read_header(layout)), cells)

    def get_field(index: Column) -> Column:
        return null_if_missing(get("_cells", index))

    fields = {
        name: get_field(col("_slots")[i]) for i, name in enumerate(layout.columns)
    }
    fields["other_fields"] = transform_values(
        "_other_slots", lambda _, index: get_field(index)
    )
    reason = (
        when(col("_width").isNull(), "no_header")
        .when(col("_cells").isNull(), "bad_quotes")
        .when(size("_cells") > col("_width"), "too_many_fields")
    )
    if "kpi_time" in fields:
        time_text = fields.pop("kpi_time")
        df = with_columns_once(
            df, {"kpi_time": parse_time(time_text, layout.time_format)}
        )
        reason = reason.when(
            time_text.isNotNull() & col("kpi_time").isNull(), "bad_time"
        )
    for name, condition in layout.checks.items():
        reason = reason.when(condition, name)
    parsed_df = (
        df.withColumns(fields)
        .withColumn("reason", reason)
        .withColumn("line_text", expr("IF(reason IS NULL, NULL, line_text)"))
        .drop("_cells", "_width", "_slots", "_other_slots")
    )
    if delivery.skipped is None:
        return parsed_df
    return stack_tables([parsed_df, delivery.skipped.withColumn("line_no", lit(0))])


def _read_header(layout: Layout) -> dict[str, Column]:
    """Build expressions for the maximum field count and the field indexes from a file's header.

    ``_width`` is null if the header is invalid. Indexes are 0-based, with -1 for a missing name.
    """
    header = split_fields(col("header_text"))

    def get_index(name: Column) -> Column:
        return array_position(header, name).cast("int") - 1

    known_names = lit([list(names) for names in layout.columns.values()])
    extra_names = array_except(header, flatten(known_names))
    return {
        "_width": when(layout.fits(header), size(header)),
        "_slots": transform(
            known_names, lambda names: array_max(transform(names, get_index))
        ),
        "_other_slots": map_from_arrays(extra_names, transform(extra_names, get_index)),
        **{f"{c}_header": get(layout.names_for(c, header), 0) for c in layout.required},
    }


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and reason, so they can be fixed and resent."""
    return parsed_df.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
