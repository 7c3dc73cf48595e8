"""Detect persistent level shifts in a site's traffic, such as a lost sector or a unit change."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    desc,
    floor,
    get,
    inline,
    least,
    max_by,
    sort_array,
    struct,
    unix_date,
    when,
)

from mastwatch.functions.compose import any_of
from mastwatch.functions.times import hour_start, midnight_hour_number
from mastwatch.models.rhythm import (
    SATURDAY_AND_SUNDAY,
    fit_seasonality,
    from_log,
    is_weekend,
)
from mastwatch.operators.site_hours import SERIES

# Conversion factors between bits and bytes, and between adjacent decimal or binary prefixes.
UNIT_FACTORS = (8, 1000, 1024)

_UNIT_TOLERANCE = 0.15
_DAYS_PER_WEEK = 7


def find_level_shifts(
    site_hours: DataFrame,
    min_factor: float = 1.3,
    min_days: int = 3,
    min_hours_per_day: int = 12,
    weekend: tuple[int, ...] = SATURDAY_AND_SUNDAY,
) -> DataFrame:
    """Return one row per series and shift (``drop``, ``rise`` or ``unit_change``) with its start.

    Daily levels are seasonally adjusted and exclude outage hours. A day starts a shift if the
    medians of the weeks before and after differ by ``min_factor``, and the levels of the
    ``min_days`` on either side do not overlap. The first check ignores temporary dips; the second
    ignores gradual drift and identifies ``shift_day``, the first day mostly at the new level.
    ``first_hour`` is the change point. Levels are the payload of a typical weekday hour.

    Each daily row holds its own hourly values and those of adjacent days, so locating a change
    point needs no join with the full history and each series stays in its site's partition.
    """
    series_window = Window.partitionBy(*SERIES).orderBy("day")
    adjacent_days = collect_list(struct("day", "flattened")).over(
        series_window.rowsBetween(-1, 1)
    )
    daily_levels = (
        fit_seasonality(site_hours, SERIES, weekend)
        .days.withColumn("around", adjacent_days)
        .filter(col("hours") >= min_hours_per_day)
    )
    before_window = series_window.rowsBetween(-min_days, -1)
    after_window = series_window.rowsBetween(0, min_days - 1)
    level_stats = daily_levels.withColumns(
        {
            "week_before": collect_list("level").over(
                series_window.rowsBetween(-_DAYS_PER_WEEK, -1)
            ),
            "week_after": collect_list("level").over(
                series_window.rowsBetween(0, _DAYS_PER_WEEK - 1)
            ),
            "gap_up": F.min("level").over(after_window)
            - F.max("level").over(before_window),
            "gap_down": F.min("level").over(before_window)
            - F.max("level").over(after_window),
        }
    ).withColumns({"before": _median("week_before"), "after": _median("week_after")})

    log_ratio = col("after") - col("before")
    gap = when(log_ratio > 0, col("gap_up")).otherwise(col("gap_down"))
    is_unit_change = any_of(
        F.abs(F.abs(log_ratio) - math.log(f)) <= _UNIT_TOLERANCE for f in UNIT_FACTORS
    )
    shift_type = (
        when(is_unit_change, "unit_change")
        .when(log_ratio > 0, "rise")
        .otherwise("drop")
    )
    return (
        level_stats.filter(
            least(F.size("week_before"), F.size("week_after")) >= min_days
        )
        .filter(
            (F.abs(log_ratio) >= math.log(min_factor)) & (gap >= F.abs(log_ratio) / 3)
        )
        .withColumns({"shift_day": col("day"), "gap": gap})
        .transform(_deduplicate_adjacent_shifts)
        .transform(_with_shift_start, weekend)
        .select(
            *SERIES,
            "shift_day",
            "first_hour",
            shift_type.alias("kind"),
            from_log(log_ratio).alias("factor"),
            from_log(col("before")).alias("level_before_kb"),
            from_log(col("after")).alias("level_after_kb"),
        )
    )


def _median(array_col: str) -> Column:
    sorted_values = sort_array(array_col)
    size = F.size(array_col)
    lower, upper = (
        get(sorted_values, floor(n / 2).cast("int")) for n in (size - 1, size)
    )
    return (lower + upper) / 2


def _deduplicate_adjacent_shifts(shifts: DataFrame) -> DataFrame:
    """Keep the widest gap among adjacent days, since a midday shift can be detected on both."""
    adjacent_window = (
        Window.partitionBy(*SERIES).orderBy(unix_date("shift_day")).rangeBetween(-1, 1)
    )
    max_gap_day = F.max(struct("gap", "shift_day")).over(adjacent_window)["shift_day"]
    return shifts.withColumn("best", max_gap_day).filter("shift_day = best")


def _with_shift_start(shifts: DataFrame, weekend: tuple[int, ...]) -> DataFrame:
    """Classify nearby hours by nearest level and start each shift at the best-fitting split."""
    shift_keys = [*SERIES, "shift_day", "before", "after"]
    level = col("log") - is_weekend("day", weekend) * col("weekend_effect")
    is_new_level = F.abs(level - col("after")) < F.abs(level - col("before"))
    reverse_window = Window.partitionBy(*shift_keys).orderBy(desc("hour"))
    return (
        shifts.select(*shift_keys, "weekend_effect", inline("around"))
        .filter(F.abs(datediff("day", "shift_day")) <= 1)
        .select(*shift_keys, "weekend_effect", "day", inline("flattened"))
        .withColumn("hour", midnight_hour_number("day") + col("hour_of_day"))
        .withColumn(
            "majority", F.sum(when(is_new_level, 1).otherwise(-1)).over(reverse_window)
        )
        .groupBy(*shift_keys)
        .agg(hour_start(max_by("hour", struct("majority", "hour"))).alias("first_hour"))
    )
