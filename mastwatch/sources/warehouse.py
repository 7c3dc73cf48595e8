"""The warehouse directory that the reports, audits and models read their tables from.

A table is either published in that directory by the loaders in :mod:`mastwatch.plans.ingest`, or
written by an external tool as Parquet at ``<folder>/<name>.parquet``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mastwatch.config import COUNTER_FEEDS, DEFAULTS, CounterFeed, Settings
from mastwatch.sources.exports import vendor_table
from mastwatch.sources.lookups import (
    Lookups,
    load_deactivated,
    load_register,
    load_unsync,
)
from mastwatch.sources.store import Snapshot, TableStore
from mastwatch.validation import require_columns

LINE_COLUMNS = ("file_id", "line_no", "run_day", "file_name", "line_text")

_PUBLISHED_TABLE_NAMES = {"kpi_hourly": "kpi", "unsync_matrix": "unsync_flags"}


@dataclass(frozen=True)
class Warehouse:
    """Lazily loads each table and validates its columns.

    If ``days`` is set, tables with a ``run_day`` column are filtered to those days.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    days: Sequence[date] | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def _published(self) -> Snapshot:
        return TableStore(self.spark, self.folder).snapshot()

    def table(self, name: str) -> DataFrame:
        published_name = _PUBLISHED_TABLE_NAMES.get(name, name)
        if published_name in self._published:
            return self._published.read(published_name, self.days)
        df = self.spark.read.parquet(self.path(name))
        if self.days is None or "run_day" not in df.columns:
            return df
        return df.filter(col("run_day").isin(*self.days))

    @cached_property
    def kpi(self) -> DataFrame:
        required = ["run_day", "kpi_time", "site", *self.settings.kpi_columns]
        return require_columns(self.table("kpi_hourly"), required, "kpi_hourly")

    @cached_property
    def export_lines(self) -> DataFrame:
        return require_columns(self.table("export_lines"), LINE_COLUMNS, "export_lines")

    @cached_property
    def register(self) -> DataFrame:
        return load_register(
            self.spark, self.table("site_register"), settings=self.settings
        )

    @cached_property
    def deactivated(self) -> DataFrame:
        return load_deactivated(self.spark, self.table("deactivated_list"))

    @cached_property
    def unsync(self) -> DataFrame:
        return load_unsync(self.spark, self.table("unsync_matrix"))

    @property
    def lookups(self) -> Lookups:
        return Lookups(self.register, self.deactivated, self.unsync)

    def counters(
        self, *techs: int, times: Column | None = None
    ) -> dict[CounterFeed, DataFrame]:
        """Return each vendor's counter table for ``techs``, optionally filtered by ``times``."""
        feeds = [feed for feed in COUNTER_FEEDS if feed.tech in techs]
        time_filter = lit(True) if times is None else times
        if "counters" in self._published:
            counters_df = self._published.read("counters").filter(time_filter)
            return {feed: vendor_table(counters_df, feed) for feed in feeds}
        return {feed: self.table(feed.table).filter(time_filter) for feed in feeds}
