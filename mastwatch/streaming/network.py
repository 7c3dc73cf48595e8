"""Network-wide streaming aggregates: reporting sites per hour and failure rates per region."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import stack_tables
from mastwatch.functions.times import HOURS_PER_DAY, hour_number, hour_start
from mastwatch.operators.readings import clean_rows, with_region
from mastwatch.operators.rules import with_failure_flags
from mastwatch.sources.store import Transaction
from mastwatch.streaming.daily_state import (
    Reach,
    deduplicate_across_batches,
    replace_days,
    running_totals,
    with_kpi_day,
)
from mastwatch.streaming.runtime import AVAILABLE_NOW, Trigger, publish_batches
from mastwatch.workspace import checkpoint


def start_hourly_coverage(
    kpi: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``coverage`` table: the exact site count per timestamp, including late data."""
    reports = (
        clean_rows(kpi, settings)
        .filter("kpi_time IS NOT NULL")
        .select("kpi_time", "site")
    )

    def update_coverage(batch: DataFrame, txn: Transaction) -> None:
        scan_range = Reach.of(batch, "kpi_time")
        keys = ["kpi_time", "site"]
        new_sites = deduplicate_across_batches(
            txn, "seen_sites", batch.dropna(), keys, scan_range
        )
        increments = stack_tables(
            [
                new_sites.selectExpr(
                    "kpi_day", "kpi_time", "1 AS site_count", "0 AS row_count"
                ),
                batch.selectExpr(
                    "kpi_day", "kpi_time", "0 AS site_count", "1 AS row_count"
                ),
            ]
        )
        count_columns = ["site_count", "row_count"]
        totals = running_totals(
            txn, "coverage", increments, count_columns, scan_range.days
        )
        is_low = col("site_count") <= settings.coverage_threshold
        replace_days(
            txn, "coverage", totals.withColumn("is_low", is_low), scan_range.days
        )

    return publish_batches(with_kpi_day(reports), output, update_coverage, trigger)


def start_failure_rates(
    kpi: DataFrame,
    output: str,
    period_hours: int = 6,
    max_delay_hours: int = 24,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``failure_rates`` table: each region's failure rate in windows sliding hourly.

    Lines loaded twice are deduplicated. Rows delivered too late go to ``late_rows``. Lateness is
    based on each row's ``delivered_at``, so the result does not depend on file order.
    """
    is_late = expr(f"delivered_at > kpi_time + INTERVAL {max_delay_hours} HOURS")
    count_columns = ["readings", "failing_readings"]
    day_offsets = range(math.ceil((period_hours - 1) / HOURS_PER_DAY) + 1)

    def update_failure_rates(batch: DataFrame, txn: Transaction) -> None:
        txn.append("late_rows", batch.filter(is_late))
        lines = checkpoint(_line_failure_flags(batch.filter(~is_late), settings))
        scan_range = Reach.of(lines, "file_id")
        new_lines = deduplicate_across_batches(
            txn, "seen_lines", lines, ["file_id", "line_no"], scan_range
        )

        increments = _count_by_period(new_lines, period_hours, settings)
        period_days = sorted(
            {
                day - timedelta(offset)
                for day in scan_range.days
                for offset in day_offsets
            }
        )
        totals = running_totals(
            txn, "failure_rates", increments, count_columns, period_days
        )
        rates = totals.withColumn(
            "failing_share", col("failing_readings") / col("readings")
        )
        replace_days(txn, "failure_rates", rates, period_days)

    return publish_batches(kpi, output, update_failure_rates, trigger)


def _line_failure_flags(df: DataFrame, settings: Settings) -> DataFrame:
    """Return the time, region and per-technology failure flags of each clean line with a site id."""
    lines = with_failure_flags(
        with_region(clean_rows(df, settings), settings), settings
    )
    flag_columns = [f"failing_{tech}g" for tech in settings.techs]
    return with_kpi_day(
        lines.select("file_id", "line_no", "kpi_time", "region", *flag_columns)
    )


def _count_by_period(
    lines: DataFrame, period_hours: int, settings: Settings
) -> DataFrame:
    """Pre-aggregate by hour so that only the hourly counts are exploded into sliding windows."""
    failure_counts = {
        str(tech): count_if(f"failing_{tech}g") for tech in settings.techs
    }
    period_starts = transform(
        sequence(col("hour") - (period_hours - 1), "hour"), hour_start
    )
    periods = (
        lines.groupBy(hour_number("kpi_time").alias("hour"), "region")
        .agg(
            count("*").alias("readings"),
            *(failure_counts[tech].alias(tech) for tech in failure_counts),
        )
        .withColumn("period_start", explode(period_starts))
        .unpivot(
            ["period_start", "region", "readings"],
            list(failure_counts),
            "tech",
            "failing_readings",
        )
        .withColumn("tech", col("tech").cast("int"))
    )
    return with_kpi_day(periods, "period_start")
