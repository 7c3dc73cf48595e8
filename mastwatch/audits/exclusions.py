"""Audits of which failures are excluded from the report, and why.

Failures are aggregated first and then weighted by their number of matching lookup rows, so these
jobs reproduce the report's counts without its join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date, when

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, RULES, Settings
from mastwatch.days import run_days
from mastwatch.functions.compose import cross_join_values, sum_with_zero_fill
from mastwatch.functions.times import hour_of_day
from mastwatch.operators.exclusions import deactivation_applies
from mastwatch.operators.readings import ROW_COLUMNS, with_site_id
from mastwatch.operators.rules import count_failures, find_failures
from mastwatch.operators.scope import (
    count_by_exclusion_stage,
    aggregate_lookups,
    filter_in_scope,
    out_of_sync,
    with_scope,
)
from mastwatch.sources.lookups import Lookups


def build_exclusion_funnel(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows remaining after each exclusion per run, technology and rule, including zeros."""
    groups = cross_join_values(run_days(kpi), tech=settings.techs, rule=RULES)
    stages = ["failures", "after_register", "after_deactivation", "findings"]
    return sum_with_zero_fill(
        count_by_exclusion_stage(kpi, lookups, settings), groups, stages
    )


def find_excluded_failures(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per excluded failure, with the first matching exclusion reason."""
    reason = (
        when(col("site_id").isNull(), "no_site_id")
        .when(expr("coalesce(register_rows, 0) = 0"), "unregistered")
        .when(col("accepting_rows") == 0, "not_accepted")
        .when(col("deactivated"), "deactivated")
        .when(out_of_sync(), "out_of_sync")
    )
    return (
        with_scope(find_failures(kpi, settings), lookups, settings)
        .select("tech", "rule", *ROW_COLUMNS, "site_id", reason.alias("reason"))
        .filter("reason IS NOT NULL")
    )


def find_missed_exclusions(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return failures that are reported even though their hour is flagged as out of sync.

    A run checks only its own day's unsync matrix, and only for rows timestamped on the hour. The
    ``reason`` is ``other_folder`` for rows delivered in another day's run, else ``off_the_hour``.
    """
    unchecked_rows = kpi.filter(hour_of_day("kpi_time", col("run_day")).isNull())
    reported = filter_in_scope(
        find_failures(unchecked_rows, settings), lookups, settings
    )
    excluded_hours = (
        aggregate_lookups(lookups, settings)
        .selectExpr(
            "run_day AS kpi_day",
            "site_id",
            "flagged_hours & ~unflagged_hours AS excused",
        )
        .filter("excused != 0")
    )
    reported_with_day = reported.withColumn("kpi_day", to_date("kpi_time"))
    reason = expr("IF(kpi_day = run_day, 'off_the_hour', 'other_folder') AS reason")
    return (
        join_hot_keys(reported_with_day, excluded_hours, ["kpi_day", "site_id"])
        .filter("getbit(excused, hour(kpi_time)) = 1")
        .select("tech", "rule", *ROW_COLUMNS, "site_id", reason)
    )


def measure_deactivation_impact(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows before and after the deactivation filter for each run and result.

    An excluded row is counted once per deactivated-list entry for its site.
    """
    candidates = find_failures(kpi, settings, settings.deactivation_techs)
    failure_counts = count_failures(candidates.filter(deactivation_applies(settings)))
    unpivot_expr = """
        stack(2, rule, failures, IF(rule = 'all_kpis', 'site_summary', NULL), 1L)
        AS (result_name, candidates)
    """
    counts = (
        with_scope(with_site_id(failure_counts, settings), lookups, settings)
        .selectExpr("run_day", "accepting_rows", "deactivated_rows", unpivot_expr)
        .filter("result_name IS NOT NULL AND accepting_rows > 0")
        .selectExpr(
            "run_day",
            "result_name",
            "candidates * accepting_rows * greatest(deactivated_rows, 1) AS before_rows",
            "candidates * accepting_rows * deactivated_rows AS excluded_rows",
            "IF(deactivated_rows = 0, candidates * accepting_rows, 0) AS after_rows",
        )
    )
    groups = cross_join_values(run_days(kpi), result_name=(*RULES, "site_summary"))
    return sum_with_zero_fill(
        counts, groups, ["before_rows", "excluded_rows", "after_rows"]
    )
