"""Approximate aggregates for long histories, which shuffle small sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
)

from mastwatch.config import DEFAULTS, MEASURES, RULES, Settings
from mastwatch.days import list_days, run_days
from mastwatch.functions.cells import positive_or_null
from mastwatch.functions.compose import (
    create_value_grid,
    stack_tables,
    with_columns_once,
)
from mastwatch.functions.identifiers import extract_region
from mastwatch.functions.times import date_sequence
from mastwatch.operators.readings import clean_rows, to_readings
from mastwatch.operators.scope import count_accepted_failures
from mastwatch.sources.store import TableStore

FAILURE_SKETCHES = "failure_sketches"

_SITE_COUNT_RSD = 0.02
_SKETCH_LOG_BUCKETS = 14
_QUANTILE_ACCURACY = 2000
_TRACKED_NAMES = 2000


def estimate_coverage(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the row count and a HyperLogLog++ estimate of distinct site names per timestamp."""
    return (
        clean_rows(kpi, settings)
        .filter("kpi_time IS NOT NULL")
        .groupBy("kpi_time")
        .agg(
            count("*").alias("row_count"),
            approx_count_distinct("site", _SITE_COUNT_RSD).alias("site_estimate"),
        )
    )


def store_failure_sketches(
    kpi: DataFrame,
    register: DataFrame,
    store: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the failure count and a 16 KB HLL sketch of failing sites per run, technology and rule.

    Only the days in ``kpi`` are overwritten, so a daily job passes just its own day. Returns the
    sketches of all stored days.
    """
    days = list_days(kpi)
    all_groups = create_value_grid(
        kpi.sparkSession, run_day=days, tech=settings.techs, rule=RULES
    )
    sketches = (
        stack_tables([count_accepted_failures(kpi, register, settings), all_groups])
        .groupBy("run_day", "tech", "rule")
        .agg(
            coalesce(F.sum("failures"), lit(0)).alias("failures"),
            hll_sketch_agg("site", _SKETCH_LOG_BUCKETS).alias("sites"),
        )
    )
    with store.update() as transaction:
        transaction.replace(FAILURE_SKETCHES, sketches, ["run_day"], days)
    return transaction.read(FAILURE_SKETCHES)


def estimate_affected_sites(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Merge daily sketches into rolling failure counts and distinct site estimates per run day."""
    return (
        sketches.withColumn("run_day", explode(date_sequence("run_day", window_days)))
        .join(run_days(sketches), "run_day", "left_semi")
        .groupBy("run_day", "tech", "rule")
        .agg(
            F.sum("failures").alias("failures"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("site_estimate"),
        )
    )


def estimate_quantiles(
    kpi: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate percentiles of each KPI's positive values per technology and region.

    The rank error is at most 0.05%.
    """
    positive_cols = {measure: positive_or_null(col(measure)) for measure in MEASURES}
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        struct(
            lit(measure).alias("kpi"),
            count(measure).alias("value_count"),
            percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in MEASURES
    )
    estimates_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        with_columns_once(
            to_readings(kpi, settings).filter("site_id IS NOT NULL"), positive_cols
        )
        .groupBy("tech", extract_region("site_id").alias("region"))
        .agg(array(*summaries).alias("summaries"))
        .select("tech", "region", inline("summaries"))
        .select("*", explode(estimates_by_percentile).alias("percent", "estimate"))
        .select("tech", "region", "kpi", "percent", "value_count", "estimate")
    )


def estimate_heavy_hitter_sites(
    kpi: DataFrame, min_share: float = 0.015, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the site names estimated to account for at least ``min_share`` of a run's rows.

    A frequent-items sketch keeps each estimate's error within 0.1% of the run's row count.
    """
    top_k = min(int(2 / min_share), _TRACKED_NAMES)
    top_sites = expr(f"approx_top_k(site, {top_k}, {_TRACKED_NAMES})")
    return (
        clean_rows(kpi, settings)
        .filter("site IS NOT NULL")
        .groupBy("run_day")
        .agg(count("*").alias("day_rows"), top_sites.alias("frequent"))
        .select("run_day", "day_rows", inline("frequent").alias("site", "row_estimate"))
        .filter(col("row_estimate") >= min_share * col("day_rows"))
        .select("run_day", "site", "day_rows", "row_estimate")
    )
