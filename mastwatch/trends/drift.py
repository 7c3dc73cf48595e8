"""KPI distribution drift, such as from a new unit or formula, that row-level checks miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
)

from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.cells import positive_or_null, to_number
from mastwatch.operators.readings import split_by_technology, with_region

_KPI_KEYS = ["region", "tech", "kpi"]


def distribution_drift(
    kpi: DataFrame, baseline_days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift per run, region and KPI against a baseline of the preceding days.

    Values are binned by the nearest power of two, with an extra bin for anything that is not a
    finite positive number. ``shifted_share`` is the total variation distance of the two histograms:
    the fraction of the run's readings that would have to change bins to match the baseline.
    Runs without baseline readings are omitted. Only the histograms are shuffled.
    """
    text_columns = [col(f"{measure}_text").alias(measure) for measure in MEASURES]
    histograms = (
        split_by_technology(with_region(kpi, settings), settings)
        .unpivot(["run_day", "region", "tech"], text_columns, "kpi", "cell")
        .withColumn("number", to_number(col("cell")))
        .groupBy(
            "run_day",
            *_KPI_KEYS,
            floor(log2(positive_or_null(col("number"))) + 0.5).alias("bin"),
        )
        .count()
    )
    histogram_window = Window.partitionBy("run_day", *_KPI_KEYS)
    return (
        histograms.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("run_day", "age").alias("run_day"), *_KPI_KEYS, "bin")
        .agg(
            expr("sum(IF(age = 0, count, 0)) AS today"),
            expr("sum(IF(age > 0, count, 0)) AS before"),
        )
        .withColumn("readings", F.sum("today").over(histogram_window))
        .withColumn("baseline_readings", F.sum("before").over(histogram_window))
        .filter("readings > 0 AND baseline_readings > 0")
        .groupBy("run_day", *_KPI_KEYS, "readings", "baseline_readings")
        .agg(
            expr(
                "sum(abs(today / readings - before / baseline_readings)) / 2 AS shifted_share"
            )
        )
    )
