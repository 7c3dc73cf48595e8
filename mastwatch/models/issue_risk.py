"""Predict which sites will report contradictory KPI values the next day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import avg, col, count_if, date_sub, log, log1p, unix_date

from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import run_days
from mastwatch.models.logistic import fit_and_store, with_probability
from mastwatch.operators.rules import CONTRADICTIONS, fails, screen_readings
from mastwatch.operators.site_hours import SERIES
from mastwatch.sources.store import TableStore

MODEL = "issue_risk"

FEATURES = (
    "any_today",
    "today",
    "recent",
    "long_run",
    "fault_odds",
    "site_odds",
    "exposure",
)

_RECENT_DAYS = 3


def build_daily_features(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build point-in-time ``FEATURES`` and the next-day label per site, technology and run.

    ``faulty_before`` indicates a contradiction in that run. The label ``faulty`` indicates one in
    the next calendar day's run.
    """
    daily_counts = (
        screen_readings(kpi, settings)
        .filter("site IS NOT NULL")
        .groupBy(*SERIES, "run_day")
        .agg(
            count_if(fails(*CONTRADICTIONS)).alias("faults"),
            count_if(~fails("all_kpis")).alias("live"),
        )
        .withColumns({"faulty_before": col("faults") > 0, "day": unix_date("run_day")})
        .repartition("site")
    )
    series_window = Window.partitionBy(*SERIES).orderBy("day")
    log_faults = log1p("faults")

    def fault_log_odds(window: WindowSpec) -> Column:
        faulty_days = count_if("faulty_before").over(window)
        clean_days = count_if(~col("faulty_before") & (col("live") > 0)).over(window)
        return log((faulty_days + 1) / (clean_days + 1))

    return daily_counts.withColumns(
        {
            "any_today": col("faulty_before").cast("double"),
            "today": log_faults,
            "recent": avg(log_faults).over(
                series_window.rangeBetween(1 - _RECENT_DAYS, 0)
            ),
            "long_run": avg(log_faults).over(series_window),
            "fault_odds": fault_log_odds(series_window),
            "site_odds": fault_log_odds(Window.partitionBy("site").orderBy("day")),
            "exposure": log1p("live"),
            "faulty": count_if("faulty_before").over(series_window.rangeBetween(1, 1))
            > 0,
        }
    )


def train(described: DataFrame, store: TableStore, day: Column) -> None:
    """Fit the model to the outcomes of the runs before ``day``, and publish it."""
    label_days = run_days(described).filter(col("run_day") < day)
    feature_days = label_days.select(date_sub("run_day", 1).alias("run_day"))
    fit_and_store(
        described.join(feature_days, "run_day", "left_semi"),
        FEATURES,
        "faulty",
        store,
        MODEL,
    )


def score(described: DataFrame, store: TableStore, day: Column) -> DataFrame:
    """Predict fault ``risk`` with the published model for series seen the day before ``day``."""
    previous_day_features = described.filter(col("run_day") == date_sub(day, 1))
    predictions = with_probability(previous_day_features, store, MODEL, "risk")
    return predictions.select(*SERIES, "faulty_before", "faulty", "risk")
