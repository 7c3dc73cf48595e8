"""Weekly availability per site, accounting for every expected reporting hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_and,
    coalesce,
    col,
    count_if,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
)

from mastwatch.config import DEFAULTS, FULL_AVAILABILITY, Settings
from mastwatch.functions.compose import case_by_key, cross_join_values
from mastwatch.functions.times import HOURS_PER_DAY, is_on_the_hour
from mastwatch.operators.exclusions import deactivation_applies
from mastwatch.operators.rules import check_readings, fails
from mastwatch.operators.scope import SITE_DAY_KEYS, aggregate_lookups
from mastwatch.operators.sync import mask_covers
from mastwatch.sources.lookups import Lookups


def weekly_availability(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute availability and hours by status per site id, technology and week (from Monday).

    A site is expected to report 24 hours on each day it is in scope. An hour takes the first
    matching status: unsynced; measured, using its highest valid availability; down, if all its
    readings fail ``all_kpis``; unknown. ``availability_pct`` is the mean over measured and down
    hours. ``floor_pct`` and ``ceiling_pct`` also count unknown hours, as down and fully available
    respectively. Missing hours are not materialized as rows; they are derived by subtraction.
    """
    accepted_count = case_by_key(
        col("tech"), {t: col(f"accepting_{t}g") for t in settings.techs}
    )
    is_excluded = deactivation_applies(settings) & (col("deactivated_rows") > 0)
    site_days = cross_join_values(
        aggregate_lookups(lookups, settings), tech=settings.techs
    )
    expected = site_days.filter((accepted_count > 0) & ~is_excluded).select(
        *SITE_DAY_KEYS, "tech", "flagged_hours"
    )

    synced_value = when(~mask_covers("flagged_hours"), col("value"))
    daily_totals = (
        expected.join(_known_hours(kpi, settings), [*SITE_DAY_KEYS, "tech"], "left")
        .groupBy(*expected.columns)
        .agg(
            lit(HOURS_PER_DAY).alias("owed_hours"),
            bit_count("flagged_hours").alias("unsynced_hours"),
            count_if(synced_value > 0).alias("measured_hours"),
            count_if(synced_value == 0).alias("down_hours"),
            coalesce(F.sum(synced_value), lit(0.0)).alias("points"),
        )
    )
    count_columns = ["owed_hours", "unsynced_hours", "measured_hours", "down_hours"]
    weekly_totals = daily_totals.groupBy(
        "site_id", "tech", trunc("run_day", "week").alias("week_start")
    ).agg(
        *(F.sum(name).cast("int").alias(name) for name in count_columns),
        F.sum("points").alias("points"),
    )
    synced_hours = col("owed_hours") - col("unsynced_hours")
    known_hours = col("measured_hours") + col("down_hours")
    pct_sum = col("points")
    return weekly_totals.select(
        "*",
        (synced_hours - known_hours).alias("unknown_hours"),
        try_divide(pct_sum, known_hours).alias("availability_pct"),
        try_divide(pct_sum, synced_hours).alias("floor_pct"),
        try_divide(
            pct_sum + FULL_AVAILABILITY * (synced_hours - known_hours), synced_hours
        ).alias("ceiling_pct"),
    ).drop("points")


def _known_hours(kpi: DataFrame, settings: Settings) -> DataFrame:
    """Return each measured or down hour's ``value``, with ``run_day`` derived from ``kpi_time``."""
    availability = col("availability")
    valid_value = when(
        (availability > 0) & (availability <= FULL_AVAILABILITY), availability
    )
    zero_if_down = when(bool_and(fails("all_kpis")), 0.0)
    return (
        check_readings(kpi.filter(is_on_the_hour("kpi_time")), settings)
        .groupBy("site_id", "tech", "kpi_time")
        .agg(coalesce(F.max(valid_value), zero_if_down).alias("value"))
        .filter("value IS NOT NULL")
        .withColumn("run_day", to_date("kpi_time"))
    )
