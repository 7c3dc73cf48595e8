"""Entry points that run the audits against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.audits import exclusions, feed, files, lists, rules, vendors
from mastwatch.sources.deliveries import KPI_EXPORT, delivery_from_lines
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.warehouse import Warehouse


def kpi_state_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by the combined state of their three KPIs to show rule coverage."""
    return rules.build_state_matrix(Warehouse(spark, data_dir).kpi)


def dead_band_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the failure count varies with the idle throughput threshold."""
    tables = Warehouse(spark, data_dir)
    return rules.compute_idle_limit_sensitivity(tables.kpi, tables.register)


def failure_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule failures, across technologies, that often co-occur for the same site and day."""
    tables = Warehouse(spark, data_dir)
    return rules.find_frequent_failure_sets(tables.kpi, tables.register)


def failure_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of each day's failures for manual review."""
    tables = Warehouse(spark, data_dir)
    return rules.sample_failures(tables.kpi, tables.register)


def exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows remaining after each exclusion per run, technology and rule."""
    tables = Warehouse(spark, data_dir)
    return exclusions.build_exclusion_funnel(tables.kpi, tables.lookups)


def excused_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failure excluded from the report, with its exclusion reason."""
    tables = Warehouse(spark, data_dir)
    return exclusions.find_excluded_failures(tables.kpi, tables.lookups)


def missed_sync_excuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-sync failures reported because of late arrival or an off-the-hour timestamp."""
    tables = Warehouse(spark, data_dir)
    return exclusions.find_missed_exclusions(tables.kpi, tables.lookups)


def deactivation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 2G rows of each result before and after the deactivation filter."""
    tables = Warehouse(spark, data_dir)
    return exclusions.measure_deactivation_impact(
        tables.kpi, Lookups(tables.register, tables.deactivated)
    )


def lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup rows that silently drop or duplicate findings.

    Covers invalid ids, duplicate ids and incorrect totals.
    """
    tables = Warehouse(spark, data_dir)
    return lists.audit_lookup_lists(
        tables.register, tables.deactivated, tables.table("unsync_matrix")
    )


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting sites missing from the register, and accepted sites with no KPI data."""
    tables = Warehouse(spark, data_dir)
    return lists.reconcile_register(tables.kpi, tables.register)


def recoverable_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site names dropped from the report only because an accepted site's id is mistyped."""
    tables = Warehouse(spark, data_dir)
    return lists.find_mistyped_names(tables.kpi, tables.register)


def doubtful_acceptances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites treated as accepted despite unparseable or future acceptance dates."""
    return lists.find_unverified_acceptances(Warehouse(spark, data_dir).register)


def traffic_out_of_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with traffic that are unaccepted, deactivated or accepted from a future date."""
    tables = Warehouse(spark, data_dir)
    return lists.find_stale_exclusions(tables.kpi, tables.register, tables.deactivated)


def kpi_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile KPI columns per run: missing and invalid counts, range and top unparseable value."""
    return feed.profile_cells(Warehouse(spark, data_dir).kpi)


def duplicate_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate site-hours, distinguishing exact duplicates from conflicting values."""
    return feed.find_duplicate_site_hours(Warehouse(spark, data_dir).kpi)


def corrected_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose rule results changed when the same site-hour was redelivered."""
    return feed.find_changed_rule_results(Warehouse(spark, data_dir).kpi)


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery latency per region to help schedule the daily run."""
    return feed.compute_delivery_delays(Warehouse(spark, data_dir).kpi)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check pending KPI exports for schema drift, empty files and duplicate deliveries."""
    lines = Warehouse(spark, data_dir).export_lines
    return files.audit_files(delivery_from_lines(lines, KPI_EXPORT))


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 2G and 4G site-hours whose reported throughput does not match the raw counters."""
    tables = Warehouse(spark, data_dir)
    return vendors.reconcile_throughput(tables.kpi, tables.counters(2, 4))


def vendor_issue_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's daily reading failure rate, accounting for site vendor swaps."""
    tables = Warehouse(spark, data_dir)
    return vendors.compute_failure_rates_by_vendor(
        tables.kpi, tables.register, tables.counters(2, 4)
    )


def counter_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatchable, incomplete, invalid and conflicting counter rows per vendor and day."""
    return vendors.profile_counters(Warehouse(spark, data_dir).counters(2, 4))


def vendor_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes reported by multiple vendors for the same hour."""
    return vendors.find_overlapping_nodes(Warehouse(spark, data_dir).counters(2, 4))
