"""Anomalies in each site's hourly payload series that row-level rules cannot detect.

Every function takes the result of :func:`mastwatch.operators.site_hours.to_site_hours`, in which a
series has at most one row per hour of history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lag,
    last,
    lit,
    median,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from mastwatch.algorithms.runs import consecutive_runs, hour_interval_columns
from mastwatch.functions.times import hour_number, hour_start
from mastwatch.operators.site_hours import SERIES


def find_stuck_runs(site_hours: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of consecutive hours in which a series repeats exactly the same positive payload.

    Most payloads occur fewer than ``min_hours`` times in their series. They are filtered out before
    the runs are aggregated, where each would take up memory as a separate group.
    """
    keys = [*SERIES, "payload"]
    payload_window = Window.partitionBy(*keys).orderBy("hour")
    full_window = payload_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        site_hours.filter("payload > 0")
        .select(*keys, hour_number("kpi_time").alias("hour"))
        .withColumn("repeats", count("*").over(full_window))
        .filter(col("repeats") >= min_hours)
    )
    runs = consecutive_runs(candidates, keys, "hour")
    return runs.select(*SERIES, *hour_interval_columns(), "payload").filter(
        col("hour_count") >= min_hours
    )


def interpolate_gaps(site_hours: DataFrame, max_hours: int = 6) -> DataFrame:
    """Linearly interpolate the payload for each hour in gaps of up to ``max_hours``.

    ``had_reading`` distinguishes an hour with an invalid payload from an hour with no reading.
    """
    series_window = Window.partitionBy(*SERIES).orderBy("hour")
    lookback = series_window.rowsBetween(Window.unboundedPreceding, -1)
    valid_hour = when(col("payload").isNotNull(), col("hour"))
    lagged_hours = (lag("hour", n).over(series_window) for n in range(1, max_hours + 1))
    gap_hours = col("gap_hours")
    step = col("step")
    hour = col("start_hour") + step
    payload_delta = col("payload") - col("start_payload")
    return (
        site_hours.withColumn("hour", hour_number("kpi_time"))
        .withColumns(
            {
                "start_hour": F.max(valid_hour).over(lookback),
                "start_payload": last("payload", True).over(lookback),
                "seen": array(*lagged_hours),
            }
        )
        .withColumn("gap_hours", (col("hour") - col("start_hour") - 1).cast("int"))
        .filter(col("payload").isNotNull() & gap_hours.between(1, max_hours))
        .withColumn("step", explode(sequence(lit(1), gap_hours)))
        .select(
            *SERIES,
            hour_start(hour).alias("kpi_time"),
            (col("start_payload") + payload_delta * (step / (gap_hours + 1))).alias(
                "payload"
            ),
            gap_hours,
            array_contains(array_compact("seen"), hour).alias("had_reading"),
        )
    )


def find_payload_outliers(
    site_hours: DataFrame, mad_threshold: float = 6, min_days: int = 4
) -> DataFrame:
    """Find payloads that are far from the series' median for that hour of the day.

    Distance is measured in ``spread``, the median absolute deviation (MAD), which is robust to
    spikes.
    """
    hour_of_day_window = Window.partitionBy(*SERIES, "hour_of_day")
    deviation = col("payload") - col("usual_payload")
    mad = col("spread")
    return (
        site_hours.filter("payload > 0")
        .withColumn("hour_of_day", F.hour("kpi_time"))
        .withColumn("usual_payload", median("payload").over(hour_of_day_window))
        .withColumn("days", count("*").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .filter((col("days") >= min_days) & (mad > 0))
        .filter(F.abs(deviation) > mad_threshold * mad)
        .withColumn("score", deviation / mad)
        .select(*SERIES, "kpi_time", "payload", "usual_payload", "spread", "score")
    )


def clipped_baselines(site_hours: DataFrame, max_stddevs: float = 3) -> DataFrame:
    """Compute each series' payload mean and standard deviation with iterative sigma clipping.

    A series fits in a small array, so it is clipped to convergence within one row. This needs a
    single shuffle regardless of the number of iterations.
    """

    def clip_once(state: Column, _: Column) -> Column:
        threshold = max_stddevs * state["deviation"]
        inliers = F.filter(
            state["kept"], lambda value: F.abs(value - state["mean"]) <= threshold
        )
        return when(state["settled"], state).otherwise(
            _clipping_stats(inliers, state["passes"] + 1, max_stddevs)
        )

    values = col("values")
    clipped = aggregate(values, _clipping_stats(values, lit(0), max_stddevs), clip_once)
    return (
        site_hours.filter("payload > 0")
        .groupBy(*SERIES)
        .agg(sort_array(collect_list("payload")).alias("values"))
        .select(*SERIES, size(values).alias("hours"), inline(array(clipped)))
        .selectExpr(
            *SERIES,
            "bigint(size(kept)) AS kept_hours",
            "bigint(hours - size(kept)) AS dropped_hours",
            "mean AS mean_kb",
            "deviation AS deviation_kb",
            "passes AS rounds",
        )
    )


def _clipping_stats(
    sorted_values: Column, iterations: Column, max_stddevs: float
) -> Column:
    """Compute the mean, population standard deviation and convergence flag of sorted values.

    Clipping has converged when no value is an outlier. Each step transforms a single-element array,
    so the previous step's result is bound to a lambda variable and not recomputed for every payload.
    """

    def sum_by(values: Column, func) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + func(value))

    def with_mean(values: Column) -> Column:
        low = element_at(values, 1)
        high = element_at(values, -1)
        mean = when(low == high, low).otherwise(
            sum_by(values, lambda v: v) / size(values)
        )
        return struct(
            values.alias("kept"), mean.alias("mean"), iterations.alias("passes")
        )

    def with_stddev(stats: Column) -> Column:
        sum_of_squares = sum_by(
            stats["kept"], lambda value: F.pow(value - stats["mean"], 2)
        )
        return stats.withField("deviation", sqrt(sum_of_squares / size(stats["kept"])))

    def with_convergence_flag(stats: Column) -> Column:
        deltas = (
            F.abs(element_at(stats["kept"], index) - stats["mean"]) for index in (1, -1)
        )
        return stats.withField(
            "settled", greatest(*deltas) <= max_stddevs * stats["deviation"]
        )

    state = array(sorted_values)
    for step in (with_mean, with_stddev, with_convergence_flag):
        state = transform(state, step)
    return state[0]
