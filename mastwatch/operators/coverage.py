"""Check whether enough sites reported in each hour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_distinct, count_if, row_number, when

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.cells import is_malformed
from mastwatch.operators.readings import require_kpi_columns


def count_hourly_coverage(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count clean rows and their distinct sites per run and timestamp, including null times."""
    is_clean = ~is_malformed(settings)
    site_count = count_distinct(when(is_clean, col("site"))).alias("site_count")
    hourly_groups = require_kpi_columns(kpi, settings).groupBy("run_day", "kpi_time")
    return hourly_groups.agg(site_count, count_if(is_clean).alias("total_rows"))


def filter_low_coverage(
    hourly_coverage: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep :func:`count_hourly_coverage` rows at or below the site threshold, ranked by time."""
    position = row_number().over(Window.partitionBy("run_day").orderBy("kpi_time"))
    return (
        hourly_coverage.filter("kpi_time IS NOT NULL AND total_rows > 0")
        .filter(col("site_count") <= settings.coverage_threshold)
        .select("run_day", "kpi_time", "site_count", position.alias("position"))
    )


def find_low_coverage(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each run's timestamps with a site count at or below the threshold, ranked by time."""
    return filter_low_coverage(count_hourly_coverage(kpi, settings), settings)
