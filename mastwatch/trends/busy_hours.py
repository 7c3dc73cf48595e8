"""Busy-hour readings for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, to_date

from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.compose import stack_tables
from mastwatch.operators.readings import require_kpi_columns
from mastwatch.operators.site_hours import (
    HAS_FAILURE,
    SERIES,
    site_routes,
    to_site_hours,
)


def find_busy_hours(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the earliest peak-payload hour and its failure flag per site, technology and day.

    Rows of non-skewed sites are shuffled only once. Detecting the hot keys costs an extra count.
    """
    site_counts = (
        require_kpi_columns(kpi, settings)
        .filter("site IS NOT NULL")
        .groupBy("site")
        .count()
    )
    return stack_tables(
        _select_peak_hours(
            to_site_hours(kpi, [*MEASURES, HAS_FAILURE], settings, route=route)
        )
        for route in site_routes(site_counts, "site")
    )


def _select_peak_hours(site_hours: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*SERIES, "kpi_day").orderBy(
        desc("payload"), "kpi_time"
    )
    day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        site_hours.filter("payload > 0")
        .withColumn("kpi_day", to_date("kpi_time"))
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "payload_share": col("payload") / F.sum("payload").over(day_window),
            }
        )
        .filter("rank = 1")
        .withColumnRenamed("kpi_time", "busy_hour")
        .select(
            *SERIES, "kpi_day", "busy_hour", *MEASURES, "payload_share", HAS_FAILURE
        )
    )
