"""KPI feed audits: value profiling, duplicate detection and delivery latency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    to_date,
    transform,
    when,
)

from mastwatch.algorithms.joins import forget_partitioning
from mastwatch.config import DEFAULTS, FULL_AVAILABILITY, MEASURES, Settings
from mastwatch.functions.cells import INFINITY, null_if_missing, to_number
from mastwatch.functions.times import seconds_between
from mastwatch.operators.readings import (
    ARRIVAL_ORDER,
    clean_rows,
    to_readings,
    with_region,
)
from mastwatch.operators.rules import failed_rule_list, screen_readings
from mastwatch.workspace import materialize

_SITE_TIME_KEYS = ["site", "kpi_time"]


def profile_cells(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Profile each KPI column per run: counts by category, range and top unparseable value."""
    group_keys = ["run_day", "tech", "kpi"]
    text_cols = [col(f"{measure}_text").alias(measure) for measure in MEASURES]
    cells = to_readings(kpi, settings).unpivot(
        ["run_day", "tech"], text_cols, "kpi", "cell"
    )

    number = col("number")
    above_max_availability = (col("kpi") == "availability") & (
        number > FULL_AVAILABILITY
    )
    too_high = (number == INFINITY) | above_max_availability
    positive_value = when((number > 0) & ~too_high, number)
    invalid_text = when(number.isNull(), null_if_missing(col("cell")))
    stats_by_invalid_text = (
        cells.withColumn("number", to_number(col("cell")))
        .groupBy(*group_keys, invalid_text.alias("junk"))
        .agg(
            count_if(number.isNull()).alias("unread"),
            count_if(number == 0).alias("zero"),
            count_if((number < 0) | too_high).alias("impossible"),
            count(positive_value).alias("positive"),
            F.min(positive_value).alias("least"),
            F.max(positive_value).alias("greatest"),
        )
    )
    return stats_by_invalid_text.groupBy(*group_keys).agg(
        expr("sum(IF(junk IS NULL, unread, 0))").alias("missing_cells"),
        expr("sum(IF(junk IS NULL, 0, unread))").alias("junk_cells"),
        F.sum("zero").alias("zero_cells"),
        F.sum("impossible").alias("impossible_cells"),
        F.sum("positive").alias("positive_cells"),
        F.min("least").alias("min_positive"),
        F.max("greatest").alias("max_positive"),
        expr("min_by(junk, (-unread, junk)) FILTER (WHERE junk IS NOT NULL)").alias(
            "top_junk"
        ),
    )


def _find_duplicate_rows(kpi: DataFrame, settings: Settings) -> DataFrame:
    """Return cleaned rows with a duplicate site and time, detected from the key columns alone."""
    rows = clean_rows(kpi, settings).dropna(subset=_SITE_TIME_KEYS)
    dup_keys = rows.groupBy(*_SITE_TIME_KEYS).count().filter("count > 1").drop("count")
    duplicates = rows.join(
        materialize(dup_keys, "repeated-keys"), _SITE_TIME_KEYS, "left_semi"
    )
    return forget_partitioning(duplicates, "site")


def find_duplicate_site_hours(
    kpi: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return duplicate (site, time) keys. A ``version_count`` above 1 means conflicting values."""
    cells = array(*(col(name).cast("string") for name in settings.kpi_columns))
    return (
        _find_duplicate_rows(kpi, settings)
        .withColumn("version", transform(cells, _normalize_cell))
        .groupBy(*_SITE_TIME_KEYS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_id", "line_no").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            count_distinct("version").alias("version_count"),
        )
    )


def _normalize_cell(cell: Column) -> Column:
    """Canonicalize numeric strings, map missing values to null and leave other text unchanged."""
    return coalesce(to_number(cell).cast("string"), null_if_missing(cell))


def find_changed_rule_results(
    kpi: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return redelivered readings whose failed rules differ between the first and latest delivery.

    The report includes every delivery, so a ``cured`` reading still has a finding but needs no
    action. A ``broken`` reading passed until redelivery, and a ``changed`` one fails in both.
    """
    delivery = struct(*ARRIVAL_ORDER, "run_day", *settings.kpi_columns)
    first_and_last = (
        _find_duplicate_rows(kpi, settings)
        .groupBy(*_SITE_TIME_KEYS)
        .agg(F.min(delivery).alias("first"), F.max(delivery).alias("last"))
        .unpivot(_SITE_TIME_KEYS, ["first", "last"], "end", "delivery")
        .select(*_SITE_TIME_KEYS, "end", "delivery.*")
    )
    outcome = (
        when(col("last_rules") == "", "cured")
        .when(col("first_rules") == "", "broken")
        .otherwise("changed")
    )
    return (
        screen_readings(first_and_last, settings)
        .groupBy("site", "tech", "kpi_time")
        .pivot("end", ["first", "last"])
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            F.max(failed_rule_list()).alias("rules"),
        )
        .filter("first_rules != last_rules")
        .withColumn("outcome", outcome)
    )


def compute_delivery_delays(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the first-delivery latency of site-hours per day and region.

    Percentiles are exact. They are computed from a histogram with one-second buckets, whose size
    depends on the range of delays rather than on the number of sites.
    """
    group_keys = ["kpi_day", "region"]
    first_arrivals = (
        clean_rows(kpi, settings)
        .filter("kpi_time IS NOT NULL")
        .groupBy("site", "kpi_time")
        .agg(
            F.min("delivered_at").alias("arrived"), F.min("run_day").alias("first_run")
        )
        .withColumn("kpi_day", to_date("kpi_time"))
    )
    histogram = (
        with_region(first_arrivals, settings)
        .groupBy(
            *group_keys, seconds_between(col("kpi_time"), col("arrived")).alias("delay")
        )
        .agg(
            count("*").alias("size"),
            expr("count_if(first_run > kpi_day)").alias("late"),
        )
    )
    window = Window.partitionBy(*group_keys)
    cumulative_counts = histogram.withColumns(
        {
            "through": F.sum("size").over(window.orderBy("delay")),
            "total": F.sum("size").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return expr(f"min(delay) FILTER (WHERE 100 * through >= {percent} * total)")

    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("size").alias("reports"),
        F.sum("late").alias("late_reports"),
        percentile(50).alias("median_delay_s"),
        percentile(95).alias("p95_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
