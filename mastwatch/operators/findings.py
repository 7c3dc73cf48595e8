"""Site-level outputs of the daily check: findings and dead-row counts per site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.compose import with_columns_once
from mastwatch.functions.identifiers import site_id_of
from mastwatch.operators.exclusions import exclude_unsynced, keep_sites_in_scope
from mastwatch.operators.readings import ROW_COLUMNS, with_site_id
from mastwatch.operators.rules import failing_readings, fails, find_failures
from mastwatch.sources.lookups import Lookups

FINDING_COLUMNS = ("tech", "rule", *ROW_COLUMNS, "site_id", *MEASURES)


def find_findings(
    kpi: DataFrame,
    lookups: Lookups,
    settings: Settings = DEFAULTS,
    techs: Sequence[int] | None = None,
) -> DataFrame:
    """Return non-excluded failures for all rules in one scan, optionally limited to ``techs``.

    Each finding has all columns of its KPI row, plus the acceptance dates and its sync flag.
    ``kpi`` may be a streaming DataFrame.
    """
    return apply_exclusions(find_failures(kpi, settings, techs), lookups, settings)


def apply_exclusions(
    failures: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the exclusions to precomputed failures and return the resulting findings."""
    # Recompute site_id so the join's null filter is not pushed down and run on all healthy rows.
    site_id = {"site_id": site_id_of("site", settings.site_id_pattern)}
    failures = with_columns_once(failures, site_id)
    in_scope = keep_sites_in_scope(failures, lookups, settings)
    if lookups.unsync is None:
        return in_scope.withColumn("unsync_flag", lit(None).cast("int"))
    return exclude_unsynced(in_scope, lookups.unsync, settings)


def count_dead_rows(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count timestamped dead readings per run, technology and site name as ``issue_count``."""
    return _count_by_site(failing_readings(kpi, settings).filter(fails("all_kpis")))


def _count_by_site(dead_readings: DataFrame) -> DataFrame:
    grouped = dead_readings.filter(col("site").isNotNull()).groupBy(
        "run_day", "tech", "site"
    )
    return grouped.agg(count("kpi_time").alias("issue_count"))


def summarize_sites(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return dead-row counts for in-scope sites.

    Out-of-sync hours are included, so a site can appear here without having a finding.
    """
    return _counts_in_scope(count_dead_rows(kpi, settings), lookups, settings)


def summarize_failing_sites(
    failures: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the same result as :func:`summarize_sites` from precomputed failures."""
    return _counts_in_scope(
        _count_by_site(failures.filter("rule = 'all_kpis'")), lookups, settings
    )


def _counts_in_scope(
    counts: DataFrame, lookups: Lookups, settings: Settings
) -> DataFrame:
    columns = [
        "run_day",
        "tech",
        "site",
        "site_id",
        "issue_count",
        *settings.acceptance_dates,
    ]
    return keep_sites_in_scope(
        with_site_id(counts, settings), lookups, settings
    ).select(*columns)
