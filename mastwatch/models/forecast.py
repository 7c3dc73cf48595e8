"""Hourly payload forecasts per site, used as a baseline for validating incoming data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    percentile,
    row_number,
    to_date,
)

from mastwatch.functions.compose import cross_join_values
from mastwatch.functions.times import HOURS_PER_DAY, hour_start, midnight_hour_number
from mastwatch.models.rhythm import (
    SATURDAY_AND_SUNDAY,
    fit_seasonality,
    from_log,
    is_weekend,
)
from mastwatch.operators.site_hours import SERIES


def forecast_payload(
    site_hours: DataFrame,
    day: date | None,
    recent_days: int = 3,
    weekend: tuple[int, ...] = SATURDAY_AND_SUNDAY,
) -> DataFrame:
    """Return 24 hourly rows of ``forecast_kb`` for each series with traffic before ``day``.

    The forecast adds the site's seasonality to the level of its most recent days with traffic, so
    it adapts to a level shift within two days. Data from ``day`` onward is excluded.
    """
    target = lit(day).cast("date")
    seasonality = fit_seasonality(
        site_hours.filter(to_date("kpi_time") < target), ["site"], weekend
    )
    recency_rank = row_number().over(Window.partitionBy(*SERIES).orderBy(desc("day")))
    target_level = col("level") + is_weekend(target, weekend) * col("weekend_effect")
    levels = (
        seasonality.days.withColumn("age", recency_rank)
        .filter(col("age") <= recent_days)
        .groupBy(*SERIES)
        .agg(percentile(target_level, 0.5, col("hours")).alias("level"))
    )
    hour_effect = coalesce("hour_effect", lit(0.0))
    return (
        cross_join_values(levels, hour_of_day=range(HOURS_PER_DAY))
        .join(seasonality.hours, ["site", "hour_of_day"], "left")
        .select(
            *SERIES,
            hour_start(midnight_hour_number(target) + col("hour_of_day")).alias(
                "kpi_time"
            ),
            from_log(col("level") + hour_effect).alias("forecast_kb"),
        )
    )


def with_actuals(forecast: DataFrame, site_hours: DataFrame) -> DataFrame:
    """Left join each hour's reported payload to its forecast as ``actual_kb``."""
    join_keys = [*SERIES, "kpi_time"]
    actuals = site_hours.selectExpr(*join_keys, "payload AS actual_kb")
    return forecast.join(actuals, join_keys, "left").select(
        *join_keys, "actual_kb", "forecast_kb"
    )
