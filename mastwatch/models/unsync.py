"""Detect out-of-sync rows before the day's unsync sheet arrives.

An out-of-sync site reports blank rows, contradictions and a fraction of its usual payload for
several consecutive hours, and some sites lose sync repeatedly. A real outage reports zeros instead.

The sheet flags whole site-hours, so the model trains on and scores hours rather than lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    bool_and,
    col,
    count,
    count_if,
    greatest,
    hour,
    least,
    lit,
    log,
    median,
    unix_date,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.cells import positive_or_null, to_number
from mastwatch.functions.times import hour_number, hour_of_day
from mastwatch.models.logistic import fit_and_store, with_probability
from mastwatch.operators.readings import ROW_COLUMNS, clean_rows, with_site_id
from mastwatch.operators.rules import CONTRADICTIONS, fails, screen_readings
from mastwatch.operators.scope import SITE_DAY_KEYS
from mastwatch.operators.sync import hour_masks, mask_covers
from mastwatch.sources.store import TableStore

MODEL = "unsync_classifier"

_SYMPTOMS = ("blank", "zeroed", "contradictory")
_CONTEXT = (
    "shortfall",
    *(f"nearby_{name}" for name in (*_SYMPTOMS, "shortfall")),
    "past_odds",
)
FEATURES = ("missing", *_SYMPTOMS, *_CONTEXT)

_NEARBY_HOURS = 2
_PRIOR_HOURS = 24
_MAX_SHORTFALL = 3.0


def _compute_symptoms(kpi: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate data quality indicators per site-hour for on-the-hour readings of the run day."""
    missing_count = sum(col(f"{measure}_missing").cast("int") for measure in MEASURES)
    missing_rate = avg(missing_count) / len(MEASURES)
    is_on_run_day = hour_of_day("kpi_time", col("run_day")).isNotNull()
    eligible_readings = kpi.filter(
        is_on_run_day & col("site").rlike(settings.site_id_pattern)
    )
    return (
        screen_readings(eligible_readings, settings)
        .withColumn("payload", to_number(col("payload_text")))
        .groupBy("run_day", "site", "kpi_time")
        .agg(
            missing_rate.alias("missing"),
            (missing_rate == 1).cast("double").alias("blank"),
            (bool_and(fails("all_kpis")) & (missing_rate < 1))
            .cast("double")
            .alias("zeroed"),
            avg(fails(*CONTRADICTIONS).cast("int")).alias("contradictory"),
            log(F.max(positive_or_null(col("payload")))).alias("traffic"),
        )
    )


def build_hourly_features(
    kpi: DataFrame, unsync: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the ``FEATURES`` and ``label`` for each site-hour that an unsync sheet could flag.

    Features cover the hour's symptoms, those of nearby hours, and the site's history. Only the
    label uses the same day's sheet.
    """
    combined_mask = bit_or("flagged_hours").alias("flagged_hours")
    labelled_hours = (
        with_site_id(_compute_symptoms(kpi, settings), settings)
        .join(
            hour_masks(unsync, settings).groupBy(*SITE_DAY_KEYS).agg(combined_mask),
            SITE_DAY_KEYS,
            "left",
        )
        .withColumn("label", mask_covers("flagged_hours").cast("int"))
        .repartition("site")
    )
    site_window = Window.partitionBy("site")
    nearby_window = site_window.orderBy(hour_number("kpi_time")).rangeBetween(
        -_NEARBY_HOURS, _NEARBY_HOURS
    )
    history_window = site_window.orderBy(unix_date("run_day")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    baseline = median("traffic").over(Window.partitionBy("site", hour("kpi_time")))
    shortfall = least(
        greatest(baseline - col("traffic"), lit(0.0)), lit(_MAX_SHORTFALL)
    )
    past_flag_count = count_if(col("label") == 1).over(history_window)
    past_flag_rate = (past_flag_count + 1) / (
        count("*").over(history_window) + _PRIOR_HOURS
    )
    return (
        labelled_hours.withColumn("shortfall", shortfall)
        .withColumns(
            {
                f"nearby_{c}": avg(c).over(nearby_window)
                for c in (*_SYMPTOMS, "shortfall")
            }
        )
        .withColumn("past_odds", log(past_flag_rate))
        .select("run_day", "site", "kpi_time", "label", *FEATURES)
    )


def train(described: DataFrame, store: TableStore, day: Column) -> None:
    """Fit the classifier on site-hours from the runs before ``day``, and publish it."""
    fit_and_store(
        described.filter(col("run_day") < day), FEATURES, "label", store, MODEL
    )


def score(described: DataFrame, store: TableStore, day: Column) -> DataFrame:
    """Return the published model's out-of-sync ``score`` for each site-hour in the day's run."""
    predictions = with_probability(
        described.filter(col("run_day") == day), store, MODEL, "score"
    )
    return predictions.select("run_day", "site", "kpi_time", "label", "score")


def score_lines(
    kpi: DataFrame, scores: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join deduplicated clean lines to the ``label`` and ``score`` of their site-hour."""
    lines = clean_rows(kpi, settings).select(*ROW_COLUMNS).distinct()
    scored_lines = join_hot_keys(lines, scores, ["run_day", "site", "kpi_time"])
    return scored_lines.select(
        "file_id", "line_no", "site", "kpi_time", "label", "score"
    )
