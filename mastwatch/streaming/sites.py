"""Per-site streaming jobs: dead row totals, latest readings and outage alerts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from mastwatch.algorithms.latest import get_latest_rows
from mastwatch.algorithms.runs import merge_intervals
from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.days import list_days
from mastwatch.functions.times import hour_number, hour_start, is_on_the_hour
from mastwatch.operators.readings import ARRIVAL_ORDER, clean_rows, with_site_id
from mastwatch.operators.rules import (
    check_readings,
    failed_rule_list,
    failing_readings,
    fails,
)
from mastwatch.operators.scope import filter_accepted, filter_in_scope
from mastwatch.operators.site_hours import SERIES
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import Transaction
from mastwatch.streaming.daily_state import replace_days
from mastwatch.streaming.runtime import AVAILABLE_NOW, Trigger, publish_batches
from mastwatch.streaming.site_state import update_sites
from mastwatch.workspace import checkpoint, run_concurrently


def start_site_summary(
    kpi: DataFrame,
    lookups: Lookups,
    output: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``site_summary`` table: dead row totals per in-scope site, across all days."""
    dead_rows = failing_readings(kpi, settings).filter(
        fails("all_kpis") & col("kpi_time").isNotNull()
    )
    increments = dead_rows.selectExpr(
        "run_day",
        "tech",
        "site",
        "1L AS issue_count",
        "kpi_time first_dead",
        "kpi_time last_dead",
    )
    agg_exprs = [
        F.sum("issue_count").alias("issue_count"),
        F.min("first_dead").alias("first_dead"),
        F.max("last_dead").alias("last_dead"),
    ]

    def update_summary(batch: DataFrame, txn: Transaction) -> None:
        daily_totals = checkpoint(
            batch.groupBy("run_day", "tech", "site").agg(*agg_exprs)
        )
        batch_lookups = lookups.for_days(list_days(daily_totals))
        counts = filter_in_scope(
            with_site_id(daily_totals, settings), batch_lookups, settings
        )
        update_sites(
            txn,
            "site_summary",
            counts,
            lambda df: df.groupBy("tech", "site").agg(*agg_exprs),
        )

    return publish_batches(increments, output, update_summary, trigger)


def start_site_status(
    kpi: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``site_status`` table: latest reading and failed rules per site and technology.

    Late rows for earlier hours are ignored, while corrections to the latest hour are applied.
    The state is one raw row per site, and only those latest rows are parsed and checked.
    """
    row_struct = struct("kpi_time", *ARRIVAL_ORDER, "run_day", *settings.kpi_columns)
    latest_rows = (
        clean_rows(kpi, settings)
        .dropna(subset=["site", "kpi_time"])
        .groupBy("site")
        .agg(F.max(row_struct).alias("newest"))
        .select("site", "newest.*")
    )
    failed_rules = failed_rule_list().alias("rules")
    status = check_readings(latest_rows, settings).select(
        *SERIES, "kpi_time", *MEASURES, failed_rules
    )

    def keep_latest(df: DataFrame) -> DataFrame:
        return get_latest_rows(df, SERIES, ["is_new"]).drop("is_new")

    def upsert_status(batch: DataFrame, txn: Transaction) -> None:
        update_sites(
            txn, "site_status", batch.withColumn("is_new", lit(True)), keep_latest
        )

    return publish_batches(status, output, upsert_status, trigger, "update")


def start_outage_alerts(
    kpi: DataFrame,
    register: DataFrame,
    output: str,
    alert_after_hours: int = 3,
    settings: Settings = DEFAULTS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the ``alerts`` table: one row per sustained outage of a site's accepted technology.

    All outage intervals, including short ones, are partitioned by end day. A batch's outage hours
    are merged with overlapping or adjacent intervals, so a late row can extend an alert or merge
    two into one. Only the partitions for the days on which those intervals end are rewritten.
    """
    dead_rows = failing_readings(kpi, settings).filter(
        fails("all_kpis") & is_on_the_hour("kpi_time")
    )
    outage_hours = dead_rows.select(
        "run_day", "site_id", *SERIES, hour_number("kpi_time").alias("hour")
    )

    def update_alerts(batch: DataFrame, txn: Transaction) -> None:
        batch = checkpoint(batch.distinct())
        batch_register = register.filter(col("run_day").isin(*list_days(batch)))
        runs = filter_accepted(batch, batch_register, settings).selectExpr(
            *SERIES, "hour first", "hour last"
        )
        affected_days = []
        if "runs" in txn:
            affected_days = _affected_run_end_days(txn, batch)
            runs = runs.unionByName(txn.read("runs", affected_days).drop("kpi_day"))
        merged = merge_intervals(runs, SERIES).withColumn(
            "kpi_day", to_date(hour_start("last"))
        )
        merged = checkpoint(merged)

        alert_hour = col("first") + (alert_after_hours - 1)
        alerts = merged.filter(col("last") >= alert_hour).select(
            *SERIES,
            hour_start("first").alias("first_hour"),
            hour_start(alert_hour).alias("alert_hour"),
            hour_start("last").alias("last_hour"),
            "kpi_day",
        )
        run_concurrently(
            txn.spark,
            lambda: replace_days(txn, "runs", merged, affected_days),
            lambda: replace_days(txn, "alerts", alerts, affected_days),
        )

    return publish_batches(outage_hours, output, update_alerts, trigger)


def _affected_run_end_days(txn: Transaction, new_hours: DataFrame) -> list[date]:
    """Return the end days of stored runs that overlap or adjoin a series' daily new-hour range."""
    lower_bound = F.min("hour") - 1
    upper_bound = F.max("hour") + 1
    min_day, max_hour = new_hours.agg(
        to_date(hour_start(lower_bound)), upper_bound
    ).first()
    candidate_days = [
        day for day in txn.partitions("runs") if min_day and day >= str(min_day)
    ]
    stored_runs = txn.read("runs", candidate_days).filter(col("first") <= lit(max_hour))
    by_day = new_hours.groupBy(*SERIES, to_date(hour_start("hour")).alias("hour_day"))
    ranges = by_day.agg(lower_bound.alias("before"), upper_bound.alias("after"))
    affected_runs = stored_runs.join(ranges, list(SERIES)).filter(
        "first <= after AND last >= before"
    )
    return list_days(affected_runs, "kpi_day")
