"""Impute throughput for hours that have traffic but no reported throughput.

Users share a cell, so throughput falls as the load nears the site's peak. On a log scale the model
is a level for each site and technology, plus one load curve per technology.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    median,
    nullif,
    percentile,
    rint,
    to_date,
    when,
)

from mastwatch.config import DEFAULTS, Settings
from mastwatch.models.rhythm import from_log
from mastwatch.operators.site_hours import SERIES
from mastwatch.sources.store import TableStore
from mastwatch.workspace import checkpoint

_PEAK_QUANTILE = 0.9
_STEPS_PER_LOG = 10
_LOWEST_STEP, _HIGHEST_STEP = -35, 10
_PRIOR_HOURS = 5


def _load_step() -> Column:
    """Bucket the payload relative to the series' peak, in steps of about ten percent."""
    step = F.round((log("payload") - col("log_peak")) * _STEPS_PER_LOG).cast("int")
    return least(greatest(step, lit(_LOWEST_STEP)), lit(_HIGHEST_STEP))


def _approx_network_median(log_value: Column) -> Column:
    """Approximate the median across sites. Rounding limits cardinality so groups fit in memory."""
    return median(rint(log_value * 200) / 200)


def fit_throughput_model(site_hours: DataFrame, store: TableStore) -> None:
    """Fit the model to the site-hours with traffic and throughput, and publish its three tables."""
    series_window = Window.partitionBy(*SERIES)
    log_kbps = col("log")
    training = checkpoint(
        site_hours.filter("payload > 0 AND throughput > 0")
        .withColumn("log", log("throughput"))
        .withColumns(
            {
                "log_peak": percentile(log("payload"), _PEAK_QUANTILE).over(
                    series_window
                ),
                "usual": median("log").over(series_window),
            }
        )
        .select(*SERIES, "log", "log_peak", "usual", _load_step().alias("load_step"))
    )
    shrinkage = count("*") / (count("*") + _PRIOR_HOURS)
    load_effect = (shrinkage * _approx_network_median(log_kbps - col("usual"))).alias(
        "load_effect"
    )
    site_level = median(log_kbps - col("load_effect")).alias("site_level")
    tech_level = _approx_network_median(log_kbps).alias("tech_level")
    with store.update() as txn:
        txn.replace(
            "load_curve", training.groupBy("tech", "load_step").agg(load_effect)
        )
        with_load_effect = training.join(txn.read("load_curve"), ["tech", "load_step"])
        txn.replace(
            "site_levels", with_load_effect.groupBy(*SERIES, "log_peak").agg(site_level)
        )
        txn.replace("tech_levels", training.groupBy("tech").agg(tech_level))


def estimate_throughput(
    site_hours: DataFrame, store: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the published model's ``estimate_kbps`` to site-hours that carried traffic.

    Unseen sites fall back to their technology's median. Unseen technologies fall back to just
    above the idle threshold, since all that is known is that the hour was not idle.
    """
    model = store.snapshot()
    site_estimate = col("site_level") + coalesce("load_effect", lit(0.0))
    log_kbps = coalesce(site_estimate, "tech_level", log1p(lit(settings.idle_kbps)))
    return (
        site_hours.join(model.read("site_levels"), list(SERIES), "left")
        .withColumn("load_step", _load_step())
        .join(model.read("load_curve"), ["tech", "load_step"], "left")
        .join(model.read("tech_levels"), "tech", "left")
        .select(*site_hours.columns, from_log(log_kbps).alias("estimate_kbps"))
    )


def train(site_hours: DataFrame, store: TableStore, day: Column) -> None:
    """Fit the model to the hours before ``day``, and publish it."""
    fit_throughput_model(site_hours.filter(to_date("kpi_time") < day), store)


def score(site_hours: DataFrame, store: TableStore, day: Column) -> DataFrame:
    """Estimate throughput for hours with traffic, labelling each with a ``role``.

    Hours with null or zero throughput are ``imputed``, regardless of date. Hours with throughput
    from ``day`` onward form the ``holdout`` set, with ``actual_kbps`` for evaluating the model.
    """
    actual = nullif("throughput", lit(0.0))
    role = when(actual.isNull(), "imputed").when(to_date("kpi_time") >= day, "holdout")
    to_score = site_hours.withColumns({"role": role, "actual_kbps": actual}).dropna(
        subset="role"
    )
    estimated = estimate_throughput(to_score, store)
    return estimated.select(*SERIES, "kpi_time", "role", "actual_kbps", "estimate_kbps")
