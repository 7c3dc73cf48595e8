"""Standalone queries that run each step of the daily check against a warehouse directory.

Use them to inspect the effect of a rule or exclusion without running the full report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from mastwatch.algorithms.joins import forget_partitioning
from mastwatch.algorithms.ranking import add_row_number
from mastwatch.config import DEFAULTS, MEASURES, RULES, Settings
from mastwatch.functions.cells import classify_cell, kbps_to_mbytes
from mastwatch.operators import exclusions
from mastwatch.operators.counters import merge_counters
from mastwatch.operators.coverage import count_hourly_coverage, filter_low_coverage
from mastwatch.operators.findings import (
    FINDING_COLUMNS,
    count_dead_rows,
    find_findings,
    summarize_failing_sites,
    apply_exclusions,
)
from mastwatch.operators.readings import ROW_COLUMNS, clean_rows, to_readings
from mastwatch.operators.rules import (
    failing_readings,
    fails,
    find_failures,
    screen_readings,
)
from mastwatch.operators.summary import count_clean_rows, summarize
from mastwatch.operators.sync import sync_cells
from mastwatch.sources.warehouse import Warehouse
from mastwatch.workspace import checkpoint, materialize


def drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI table without malformed export rows."""
    return clean_rows(Warehouse(spark, data_dir).kpi)


def total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows in each run."""
    return count_clean_rows(Warehouse(spark, data_dir).kpi)


def kpi_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed readings per row and technology, distinguishing missing from invalid values."""
    states = [
        classify_cell(col(f"{m}_text"), col(m)).alias(f"{m}_state") for m in MEASURES
    ]
    mbytes = kbps_to_mbytes(col("throughput")).alias("throughput_mbytes")
    readings = to_readings(Warehouse(spark, data_dir).kpi)
    return readings.select("tech", *ROW_COLUMNS, "site_id", *MEASURES, mbytes, *states)


def kpi_state_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with a non-null failure flag per rule, regardless of its values."""
    checked = screen_readings(Warehouse(spark, data_dir).kpi)
    return checked.select("tech", *ROW_COLUMNS, *(f"fails_{rule}" for rule in RULES))


def _failures_for_rule(spark: SparkSession, data_dir: str, rule: str) -> DataFrame:
    failing = failing_readings(Warehouse(spark, data_dir).kpi)
    return failing.filter(fails(rule)).select("tech", *ROW_COLUMNS, *MEASURES)


def throughput_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with traffic but no throughput, before exclusions."""
    return _failures_for_rule(spark, data_dir, "throughput")


def payload_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with throughput above the idle threshold but no payload, before exclusions."""
    return _failures_for_rule(spark, data_dir, "payload")


def availability_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings reported as unavailable despite having traffic, before exclusions."""
    return _failures_for_rule(spark, data_dir, "availability")


def all_kpi_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead readings (all three KPIs missing or effectively zero), before exclusions."""
    return _failures_for_rule(spark, data_dir, "all_kpis")


def accepted_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per register row and technology with an acceptance date for any band."""
    accepted = exclusions.accepted_technologies(Warehouse(spark, data_dir).register)
    return accepted.select("run_day", "site_id", "tech")


def unsync_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the unsync sheets to one row per site and hour, including null flags."""
    return sync_cells(Warehouse(spark, data_dir).unsync)


def keep_accepted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter failures using only the register, adding its acceptance dates."""
    warehouse = Warehouse(spark, data_dir)
    accepted = exclusions.keep_accepted_sites(
        find_failures(warehouse.kpi), warehouse.register
    )
    return accepted.select(*FINDING_COLUMNS, *DEFAULTS.acceptance_dates)


def exclude_deactivated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter failures using only the deactivation list."""
    warehouse = Warehouse(spark, data_dir)
    active = exclusions.exclude_deactivated(
        find_failures(warehouse.kpi), warehouse.deactivated
    )
    return active.select(*FINDING_COLUMNS)


def exclude_unsynced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter failures using only the unsync sheet, adding ``unsync_flag``."""
    warehouse = Warehouse(spark, data_dir)
    in_sync = exclusions.exclude_unsynced(
        find_failures(warehouse.kpi), warehouse.unsync
    )
    return in_sync.select(*FINDING_COLUMNS, "unsync_flag")


def deactivated_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted 2G failures excluded by the deactivation list, with the matching entity."""
    warehouse = Warehouse(spark, data_dir)
    matched = exclusions.match_deactivated(
        find_failures(warehouse.kpi, techs=[2]), warehouse.deactivated
    )
    matched = forget_partitioning(matched, "site_id")
    accepted = exclusions.keep_accepted_sites(matched, warehouse.register)
    return accepted.select(
        "rule", *ROW_COLUMNS, "site_id", "moentityname", "admin_state"
    )


def configured_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings using non-default settings.

    Availability counts as evidence of traffic, the dead-row rule is skipped for 4G, and
    deactivation applies to all technologies.
    """
    settings = Settings(
        availability_shows_traffic=True,
        skipped_rules=((4, "all_kpis"),),
        deactivation_techs=(2, 3, 4),
    )
    warehouse = Warehouse(spark, data_dir)
    return find_findings(warehouse.kpi, warehouse.lookups, settings).select(
        *FINDING_COLUMNS
    )


def site_issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead rows per run, site and technology, before exclusions."""
    return count_dead_rows(Warehouse(spark, data_dir).kpi)


def ordered_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the sites with dead rows in name order within each run and technology."""
    counts = site_issue_counts(spark, data_dir)
    return add_row_number(counts, ["run_day", "tech"], ["site"], "position")


def worst_sites_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by descending dead-row count within each run and technology, with no limit."""
    counts = site_issue_counts(spark, data_dir)
    return add_row_number(
        counts, ["run_day", "tech"], [desc("issue_count"), "site"], "position"
    )


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report summary for every stored day without writing the report."""
    warehouse = Warehouse(spark, data_dir)
    failures = find_failures(warehouse.kpi).select(
        "run_day", "kpi_time", "site", "tech", "rule"
    )
    failures = materialize(failures, "failures")
    coverage = checkpoint(count_hourly_coverage(warehouse.kpi))
    sites = summarize_failing_sites(failures, warehouse.lookups)
    return summarize(
        coverage,
        filter_low_coverage(coverage),
        apply_exclusions(failures, warehouse.lookups),
        sites,
    )


def merge_counters_4g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all vendors' 4G throughput counters into a wide table by node and hour."""
    return merge_counters(Warehouse(spark, data_dir).counters(4))


def merge_counters_2g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all vendors' 2G throughput counters into a wide table by base station and hour."""
    return merge_counters(Warehouse(spark, data_dir).counters(2)).drop("node_id")
