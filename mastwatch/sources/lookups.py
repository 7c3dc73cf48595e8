"""Loaders for the three daily lookup tables used to exempt bad readings.

Each lookup can be a DataFrame, a catalog table, or a Parquet or CSV path. The source spreadsheets'
headers are also recognized, so a sheet saved as CSV loads without changes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.times import HOURS_PER_DAY
from mastwatch.sources.filesystem import Folder
from mastwatch.validation import InputError, require_columns

Source = DataFrame | str

HOUR_COLUMNS = tuple(f"h{hour:02d}" for hour in range(HOURS_PER_DAY))

# Maps the site register's spreadsheet headers to column names.
REGISTER_HEADERS = {
    "Site ID": "site_id",
    "2G SOAC Date": "soac_date_2g",
    "U2100 SOAC Date": "soac_date_u2100",
    "U900 SOAC Date": "soac_date_u900",
    "L1800 SOAC Date": "soac_date_l1800",
    "L2600 SOAC Date": "soac_date_l2600",
    "L900 SOAC Date": "soac_date_l900",
}


@dataclass(frozen=True)
class Lookups:
    """The lookup tables used by a job. An omitted lookup exempts no readings."""

    register: DataFrame
    deactivated: DataFrame | None = None
    unsync: DataFrame | None = None

    def for_days(self, days: Sequence[date]) -> Lookups:
        """Return the lookups filtered to the given days."""
        day_filter = col("run_day").isin(*days)
        lookup_dfs = (self.register, self.deactivated, self.unsync)
        return Lookups(
            *(None if df is None else df.filter(day_filter) for df in lookup_dfs)
        )


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a CSV or Parquet file or directory, or a catalog table."""
    if isinstance(source, DataFrame):
        return source
    location = str(source).rstrip("/")
    if location.endswith(".parquet"):
        return spark.read.parquet(location)
    if location.endswith(".csv") or (
        "/" in location and Folder(spark, location).contains("*.csv")
    ):
        return _read_csv(spark, location)
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with all columns as strings; only unquoted empty fields become null.

    Quoted fields may span lines. A row that does not match the header fails the job.
    """
    options = {
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, nullValue="\0", **options
    )


def _with_run_day(df: DataFrame, run_day: date | None) -> DataFrame:
    """Add ``run_day``, if given, to a single-day sheet that lacks the column."""
    if run_day is None or "run_day" in df.columns:
        return df
    return df.withColumn("run_day", lit(run_day))


def _validate_lookup(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    require_columns(df, ["run_day", *columns], name)
    return df.withColumn("run_day", to_date("run_day"))


def load_register(
    spark: SparkSession,
    source: Source,
    run_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load each day's on-air sites, with one acceptance date per band. IDs are not normalized."""
    register_df = _with_run_day(read_source(spark, source), run_day).withColumnsRenamed(
        REGISTER_HEADERS
    )
    columns = ["site_id", *settings.acceptance_dates]
    return _validate_lookup(register_df, columns, "the site register").select(
        "run_day", *columns
    )


def load_deactivated(
    spark: SparkSession, source: Source, run_day: date | None = None
) -> DataFrame:
    """Load each day's deactivated entities. Every row applies, regardless of its other columns."""
    deactivated_df = _with_run_day(read_source(spark, source), run_day)
    deactivated_df = deactivated_df.withColumnRenamed("MOENTITYNAME", "moentityname")
    return _validate_lookup(deactivated_df, ["moentityname"], "the deactivation list")


def load_unsync(
    spark: SparkSession, source: Source, run_day: date | None = None
) -> DataFrame:
    """Load each day's out-of-sync flags, dropping the daily total column.

    Three schemas are supported: wide with columns ``h00`` to ``h23``; wide with columns named
    ``YYYYMMDDHH``; and long with ``kpi_time`` and ``unsync_flag``.
    """
    unsync_df = _with_run_day(read_source(spark, source), run_day).drop(
        "DAILY_SUMMATION", "daily_summation"
    )
    unsync_df = _validate_lookup(unsync_df, ["site_id"], "the unsync sheet")
    if "unsync_flag" in unsync_df.columns:
        return require_columns(unsync_df, ["kpi_time"], "the unsync sheet")
    if any(name in HOUR_COLUMNS for name in unsync_df.columns):
        return require_columns(unsync_df, HOUR_COLUMNS, "the unsync sheet")
    if not any(re.match("[0-9]{10}", name) for name in unsync_df.columns):
        raise InputError(
            "the unsync sheet lacks hour columns: h00 to h23, or YYYYMMDDHH"
        )
    return unsync_df


def load_lookups(
    spark: SparkSession,
    register: Source,
    deactivated: Source | None = None,
    unsync: Source | None = None,
    run_day: date | None = None,
    settings: Settings = DEFAULTS,
) -> Lookups:
    """Load and validate the lookup tables, adding ``run_day`` to any that lack the column."""
    return Lookups(
        load_register(spark, register, run_day, settings),
        None if deactivated is None else load_deactivated(spark, deactivated, run_day),
        None if unsync is None else load_unsync(spark, unsync, run_day),
    )
