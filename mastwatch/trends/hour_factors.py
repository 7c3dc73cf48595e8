"""Network-wide hourly throughput variation, controlling for each site's baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, exp, lit, median

from mastwatch.algorithms.medians import compute_exact_medians
from mastwatch.operators.site_hours import SERIES
from mastwatch.workspace import cached, checkpoint

_HOUR_KEYS = ["tech", "kpi_time"]
_MAX_BROADCAST_HOURS = 500_000


def fit_hour_factors(site_hours: DataFrame, sweeps: int = 5) -> DataFrame:
    """Estimate the ratio of throughput to the site baselines for each technology and hour.

    Uses Tukey's median polish to decompose log throughput into a site effect and an hour effect.
    Medians make it robust to outliers, and site effects control for which sites reported.

    The log values are partitioned by site once. As long as the hour effects are small enough to
    broadcast, each sweep shuffles only to compute the medians across sites.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, not {sweeps}")
    log_values = site_hours.filter("throughput > 0").selectExpr(
        "site", *_HOUR_KEYS, "ln(throughput) AS log"
    )
    site_effect = median(col("log") - col("hour_effect")).over(
        Window.partitionBy(*SERIES)
    )

    with cached(log_values.sortWithinPartitions(*SERIES)) as log_values:
        site_counts = checkpoint(
            log_values.groupBy(*_HOUR_KEYS).agg(count("*").alias("site_count"))
        )
        num_hours, max_sites = site_counts.selectExpr(
            "count(*)", "coalesce(max(site_count), 0)"
        ).first()
        current_fit = log_values.withColumn("hour_effect", lit(0.0))
        for _ in range(sweeps):
            residuals = current_fit.select(
                *_HOUR_KEYS, (col("log") - site_effect).alias("residual")
            )
            medians = compute_exact_medians(
                residuals, _HOUR_KEYS, "residual", max_sites
            )
            effects = checkpoint(medians.withColumnRenamed("median", "hour_effect"))
            can_broadcast = num_hours <= _MAX_BROADCAST_HOURS
            current_fit = log_values.join(
                broadcast(effects) if can_broadcast else effects, _HOUR_KEYS
            )

    factor = exp("hour_effect").alias("hour_factor")
    return site_counts.join(effects, _HOUR_KEYS).select(
        *_HOUR_KEYS, "site_count", factor
    )
