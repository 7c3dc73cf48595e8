"""Decompose each site's traffic into daily and weekly seasonality and an adjusted level.

Log payload is modelled as a level per site, technology and day, plus the site's hour-of-day and
weekend effects. Every component is a median, making it robust to spikes and partial outages. No
group spans more than one site's site-hours, so group size is bounded by the date range.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    hour,
    lag,
    least,
    lit,
    log,
    median,
    struct,
    to_date,
    try_divide,
    weekday,
)

from mastwatch.operators.site_hours import SERIES

SATURDAY_AND_SUNDAY = (5, 6)

_MAX_EXPONENT = 700.0


@dataclass(frozen=True)
class Seasonality:
    """Fitted components of the seasonal decomposition.

    Attributes:
        hours: The ``hour_effect`` per seasonality group and ``hour_of_day``.
        days: Per ``site``, ``tech`` and ``day``: the weekday-equivalent ``level``, the number of
            ``hours`` used to estimate it, and the site's ``weekend_effect``. The ``flattened``
            array holds each ``hour_of_day`` and its ``log`` payload minus the hour effect.
    """

    hours: DataFrame
    days: DataFrame


def is_weekend(
    day: Column | str, weekend: Sequence[int] = SATURDAY_AND_SUNDAY
) -> Column:
    """Return 1 if the day of the week is in ``weekend`` (Monday is 0), otherwise 0."""
    return weekday(day).isin(*weekend).cast("int")


def from_log(value: Column) -> Column:
    """Return ``exp(value)``, clamping the exponent to keep the result finite and positive."""
    return exp(least(greatest(value, lit(-_MAX_EXPONENT)), lit(_MAX_EXPONENT)))


def fit_seasonality(
    site_hours: DataFrame,
    group_keys: Sequence[str],
    weekend: Sequence[int] = SATURDAY_AND_SUNDAY,
) -> Seasonality:
    """Fit seasonality per site, or per site and technology, using only hours with traffic.

    Hours are compared with their own day, and weekends with the adjacent weekday, so a level shift
    in the history biases neither effect. Input already partitioned by site needs no further
    shuffle.
    """
    log_payload = col("log")
    day_window = Window.partitionBy(*SERIES, "day")
    hour_window = Window.partitionBy(*group_keys, "hour_of_day")
    with_hour_effects = (
        site_hours.filter("payload > 0")
        .withColumns({"day": to_date("kpi_time"), "hour_of_day": hour("kpi_time")})
        .select(*SERIES, "day", "hour_of_day", log("payload").alias("log"))
        .withColumn("above_day", log_payload - median(log_payload).over(day_window))
        .withColumn("hour_effect", median("above_day").over(hour_window))
        .drop("above_day")
    )

    adjusted_log = log_payload - col("hour_effect")
    series_window = Window.partitionBy(*SERIES).orderBy("day")
    level_diff = col("raw_level") - lag("raw_level").over(series_window)
    weekend_diff = col("weekend") - lag("weekend").over(series_window)
    median_step = median("weekend_step").over(Window.partitionBy(*group_keys))
    daily_levels = (
        with_hour_effects.groupBy(*SERIES, "day")
        .agg(
            median(adjusted_log).alias("raw_level"),
            count("*").alias("hours"),
            collect_list(struct("hour_of_day", adjusted_log.alias("log"))).alias(
                "flattened"
            ),
        )
        .withColumn("weekend", is_weekend("day", weekend))
        .withColumn("weekend_step", try_divide(level_diff, weekend_diff))
        .withColumn("weekend_effect", coalesce(median_step, lit(0.0)))
        .withColumn("level", expr("raw_level - weekend * weekend_effect"))
        .select(*SERIES, "day", "level", "hours", "weekend_effect", "flattened")
    )
    hour_effects = with_hour_effects.select(
        *group_keys, "hour_of_day", "hour_effect"
    ).distinct()
    return Seasonality(hour_effects, daily_levels)
