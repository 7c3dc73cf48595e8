"""Unpivot wide KPI rows into readings: throughput, payload and availability per technology."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, stack

from mastwatch.config import DEFAULTS, MEASURES, Settings, Technology
from mastwatch.functions.cells import is_malformed, to_number
from mastwatch.functions.compose import stack_tables, with_columns_once
from mastwatch.functions.identifiers import extract_region, site_id_of
from mastwatch.validation import require_columns

# Columns that identify the source line of a result row.
ROW_COLUMNS = ("run_day", "file_id", "line_no", "kpi_time", "site")

# All columns of a source KPI row, using the default catalogue.
RECORD_COLUMNS = (*ROW_COLUMNS, *DEFAULTS.kpi_columns, "remark")

# Columns that hold a reading's raw, unparsed values.
TEXT_COLUMNS = tuple(f"{measure}_text" for measure in MEASURES)

# Sort key for rows with the same hour: greater values mean a later arrival.
ARRIVAL_ORDER = ("delivered_at", "file_id", "line_no")


def rename_kpi_columns(export: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rename export headers to the canonical column names."""
    column_mapping = {kpi.header: kpi.column for kpi in settings.kpis}
    return export.withColumnsRenamed(
        {"Time": "kpi_time", "SITE": "site", **column_mapping}
    )


def union_exports(
    exports: Iterable[DataFrame], settings: Settings = DEFAULTS
) -> DataFrame:
    """Union KPI tables by canonical column name, keeping duplicates and table-specific columns."""
    return stack_tables(rename_kpi_columns(export, settings) for export in exports)


def require_kpi_columns(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    required = ["run_day", "kpi_time", "site", *settings.kpi_columns]
    return require_columns(kpi, required, "the KPI table")


def clean_rows(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Drop malformed rows, excluding them from all technologies and counts."""
    return require_kpi_columns(kpi, settings).filter(~is_malformed(settings))


def with_site_id(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``site_id``, extracted from the ``site`` name."""
    return df.withColumn("site_id", site_id_of("site", settings.site_id_pattern))


def with_region(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``region``, derived from the site id in ``site``, and drop rows without a site id."""
    region = extract_region(site_id_of("site", settings.site_id_pattern))
    return with_columns_once(df, {"region": region}).filter("region IS NOT NULL")


def technology_cells(technology: Technology) -> list[Column]:
    """Return a technology's three KPI columns as strings, even if they are stored as numbers."""
    return [col(kpi.column).cast("string") for kpi in technology.kpis]


def split_by_technology(
    kpi: DataFrame, settings: Settings = DEFAULTS, techs: Sequence[int] | None = None
) -> DataFrame:
    """Unpivot each clean row into one row per technology, so a single plan handles them all.

    Adds ``site_id``, ``tech`` and a raw ``<measure>_text`` column per measure. Unlike filtering
    afterwards, passing ``techs`` also prunes the other technologies' columns from the scan.
    """
    df = with_site_id(clean_rows(kpi, settings), settings)
    return df.select("*", _cells_by_technology(settings.chosen(techs)))


def to_readings(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert a KPI table to readings with the raw text and parsed value of each measure."""
    return split_by_technology(kpi, settings).withColumns(_numeric_measures())


@cache
def _cells_by_technology(technologies: tuple[Technology, ...]) -> Column:
    stack_args = []
    for technology in technologies:
        stack_args += [lit(technology.generation), *technology_cells(technology)]
    return stack(lit(len(technologies)), *stack_args).alias("tech", *TEXT_COLUMNS)


@cache
def _numeric_measures() -> dict[str, Column]:
    return {
        measure: to_number(col(text)) for measure, text in zip(MEASURES, TEXT_COLUMNS)
    }
