"""Intervals in which sites were down, not reporting or out of sync.

Each site-day is aggregated into 24-bit masks, one bit per hour, before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    to_date,
    when,
)

from mastwatch.algorithms.runs import consecutive_runs, hour_interval_columns
from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import run_days
from mastwatch.functions.cells import positive_or_null, to_number
from mastwatch.functions.compose import all_of, cross_join_values, stack_tables
from mastwatch.functions.times import (
    HOURS_PER_DAY,
    hour_number,
    hour_start,
    midnight_hour_number,
    is_on_the_hour,
)
from mastwatch.operators.exclusions import accepts_any
from mastwatch.operators.readings import clean_rows, with_region, with_site_id
from mastwatch.operators.rules import (
    fails,
    find_failures,
    screen_readings,
    with_failure_flags,
)
from mastwatch.operators.scope import SITE_DAY_KEYS, aggregate_lookups
from mastwatch.operators.site_hours import SERIES
from mastwatch.operators.sync import FULL_DAY_MASK, hour_masks
from mastwatch.sources.lookups import Lookups


def _explode_hour_mask(daily_masks: DataFrame, mask: str) -> DataFrame:
    """Return one row per set bit of a daily mask, with its ``bit`` index and ``hour`` number."""
    return (
        cross_join_values(
            daily_masks.filter(f"({mask}) != 0"), bit=range(HOURS_PER_DAY)
        )
        .filter(f"getbit({mask}, bit) = 1")
        .withColumn("hour", midnight_hour_number("run_day") + col("bit"))
    )


def _union_masks(mask: str) -> Column:
    return expr(f"coalesce(bit_or({mask}), 0) AS {mask}")


def find_outages(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the outage intervals per site and technology, with the time traffic resumed.

    A technology that never carried traffic at a site is treated as not installed. Only outage
    hours and the hours in which traffic resumes are exploded into rows.
    """
    hour_bit = expr("shiftleft(1, hour(kpi_time))")
    mask_exprs = {
        "seen": hour_bit,
        "alive": when(~fails("all_kpis"), hour_bit),
        "carrying": when(positive_or_null(col("payload")).isNotNull(), hour_bit),
    }
    series_window = Window.partitionBy(*SERIES)
    daily_masks = (
        screen_readings(
            kpi.filter(col("site").isNotNull() & is_on_the_hour("kpi_time")), settings
        )
        .withColumn("payload", to_number(col("payload_text")))
        .withColumns(mask_exprs)
        .groupBy(*SERIES, to_date("kpi_time").alias("run_day"))
        .agg(*map(_union_masks, mask_exprs))
        .withColumn("installed", F.max("carrying").over(series_window) > 0)
        .filter("installed")
        .selectExpr(
            "*",
            "seen & ~alive AS down",
            "carrying & ~shiftleft(carrying, 1) AS resumes",
        )
    )
    lookahead = series_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    outage_hours = (
        _explode_hour_mask(daily_masks, "down | resumes")
        .withColumn("is_down", expr("getbit(down, bit) = 1"))
        .withColumn(
            "next_traffic", expr("min(IF(is_down, NULL, hour))").over(lookahead)
        )
        .filter("is_down")
    )
    recovered_at = hour_start(F.min("next_traffic")).alias("recovered_at")
    outages = consecutive_runs(outage_hours, SERIES, "hour", recovered_at)
    return outages.select(*SERIES, *hour_interval_columns(), "recovered_at")


def blackouts_and_partial_outages(
    kpi: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows with all, or only some, technologies down per run day and affected site.

    Only the technologies for which the site is accepted are considered.
    """
    is_down = {tech: col(f"dead_{tech}g") for tech in settings.techs}
    is_accepted = {tech: col(f"accepting_{tech}g") > 0 for tech in settings.techs}
    is_blackout = all_of(is_down[tech] | ~is_accepted[tech] for tech in settings.techs)
    is_partial = {
        f"partial_{t}g": is_accepted[t] & is_down[t] & ~is_blackout
        for t in settings.techs
    }
    outage_flags = {"blackout_rows": is_blackout, **is_partial}

    pattern_counts = (
        with_failure_flags(clean_rows(kpi, settings), settings)
        .groupBy("run_day", "site", *is_down.values())
        .count()
    )
    row_count = col("count")
    return (
        with_site_id(pattern_counts, settings)
        .join(aggregate_lookups(Lookups(register), settings), SITE_DAY_KEYS)
        .withColumn(
            "accepted_techs", sum(flag.cast("int") for flag in is_accepted.values())
        )
        .filter("accepted_techs > 0")
        .groupBy("run_day", "site", "accepted_techs")
        .agg(
            F.sum(row_count).alias("total_rows"),
            *(
                F.sum(row_count * flag.cast("int")).alias(name)
                for name, flag in outage_flags.items()
            ),
        )
        .filter(greatest(*outage_flags) > 0)
    )


def _daily_absence_masks(
    kpi: DataFrame, register: DataFrame, unsync: DataFrame, settings: Settings
) -> DataFrame:
    """Build the 24-bit ``absent`` and ``flagged_hours`` masks for each accepted site and day."""
    reported = with_site_id(clean_rows(kpi, settings), settings).filter(
        is_on_the_hour("kpi_time")
    )
    masks = stack_tables(
        [
            reported.selectExpr(
                "to_date(kpi_time) AS run_day",
                "site_id",
                "shiftleft(1, hour(kpi_time)) AS present",
            ),
            register.filter(accepts_any(settings)).selectExpr(
                *SITE_DAY_KEYS, "true AS accepted"
            ),
            hour_masks(unsync, settings),
        ]
    )
    is_expected = expr("bool_or(accepted AND site_id IS NOT NULL) AS expected")
    return (
        masks.groupBy(*SITE_DAY_KEYS)
        .agg(is_expected, _union_masks("present"), _union_masks("flagged_hours"))
        .filter("expected")
        .selectExpr(
            *SITE_DAY_KEYS, f"{FULL_DAY_MASK} & ~present AS absent", "flagged_hours"
        )
    )


def coverage_of_register(
    kpi: DataFrame,
    register: DataFrame,
    unsync: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the share of accepted sites that reported in each hour of the register's days.

    Unlike a fixed threshold, this scales with the network, and it includes hours with no rows.
    ``unsynced_sites`` counts the missing sites that were out of sync.
    """
    return (
        cross_join_values(
            _daily_absence_masks(kpi, register, unsync, settings),
            bit=range(HOURS_PER_DAY),
        )
        .groupBy("run_day", "bit")
        .agg(
            count("*").alias("expected_sites"),
            expr("count_if(getbit(absent, bit) = 0) AS reporting_sites"),
            expr("count_if(getbit(absent & flagged_hours, bit) = 1) AS unsynced_sites"),
        )
        .select(
            hour_start(midnight_hour_number("run_day") + col("bit")).alias("kpi_time"),
            "*",
        )
        .withColumn("reporting_share", col("reporting_sites") / col("expected_sites"))
        .drop("run_day", "bit")
    )


def reporting_gaps(
    kpi: DataFrame,
    register: DataFrame,
    unsync: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the intervals in which an accepted site sent no rows, with out-of-sync hour counts.

    Only the missing hours are exploded into rows.
    """
    absent_hours = _explode_hour_mask(
        _daily_absence_masks(kpi, register, unsync, settings), "absent"
    )
    unsynced_count = expr("count_if(getbit(flagged_hours, bit) = 1) AS unsynced_hours")
    gaps = consecutive_runs(absent_hours, ["site_id"], "hour", unsynced_count)
    return gaps.select("site_id", *hour_interval_columns(), "unsynced_hours")


def unsynced_periods(
    kpi: DataFrame, unsync: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the intervals in which a site was out of sync, with the failure count of each."""
    flagged_hours = _explode_hour_mask(hour_masks(unsync, settings), "flagged_hours")
    failures = find_failures(kpi, settings).withColumn("hour", hour_number("kpi_time"))
    hourly = (
        flagged_hours.selectExpr("site_id", "hour", "true AS flagged")
        .unionByName(failures.selectExpr("site_id", "hour", "false AS flagged"))
        .groupBy("site_id", "hour")
        .agg(
            expr("bool_or(flagged AND site_id IS NOT NULL) AS unsynced"),
            expr("count_if(NOT flagged) AS failures"),
        )
        .filter("unsynced")
    )
    periods = consecutive_runs(
        hourly, ["site_id"], "hour", F.sum("failures").alias("failures")
    )
    return periods.select("site_id", *hour_interval_columns(), "failures")


def regional_dips(
    kpi: DataFrame, min_percent: int = 90, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find hours when a region's site count fell below ``min_percent`` of its prior 24-hour peak.

    Every hour of every run day is considered, so an hour with no rows also counts as a dip.
    """
    site_counts = (
        with_region(
            clean_rows(kpi, settings).filter(is_on_the_hour("kpi_time")), settings
        )
        .groupBy("region", hour_number("kpi_time").alias("hour"))
        .agg(count_distinct("site").alias("sites"))
    )

    def filter_to_run_days(df: DataFrame) -> DataFrame:
        dated_df = df.withColumn("run_day", to_date(hour_start("hour")))
        return dated_df.join(run_days(kpi), "run_day", "left_semi")

    return (
        filter_to_run_days(site_counts)
        .withColumn("age", explode(sequence(lit(0), lit(HOURS_PER_DAY))))
        .groupBy("region", (col("hour") + col("age")).alias("hour"))
        .agg(
            expr("max(IF(age = 0, sites, 0)) AS site_count"),
            expr("max(IF(age > 0, sites, 0)) AS recent_peak"),
        )
        .filter(100 * col("site_count") < min_percent * col("recent_peak"))
        .transform(filter_to_run_days)
        .select(
            "region", hour_start("hour").alias("kpi_time"), "site_count", "recent_peak"
        )
    )
