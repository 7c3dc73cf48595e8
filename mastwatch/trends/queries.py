"""Entry points that run the trend analyses on a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators.site_hours import to_site_hours
from mastwatch.sources.store import scratch_store
from mastwatch.sources.warehouse import Warehouse
from mastwatch.trends import (
    availability,
    busy_hours,
    drift,
    hour_factors,
    outages,
    payload,
    quality,
    shared_outages,
    sketches,
)


def _load_site_hours(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    return to_site_hours(Warehouse(spark, data_dir).kpi, [measure])


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages with their start, end and recovery times, per site and technology."""
    return outages.find_outages(Warehouse(spark, data_dir).kpi)


def outage_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify outages as whole-site blackouts or partial outages, per site and day."""
    tables = Warehouse(spark, data_dir)
    return outages.blackouts_and_partial_outages(tables.kpi, tables.register)


def weekly_site_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each accepted site's weekly availability, with bounds allowing for missing hours."""
    tables = Warehouse(spark, data_dir)
    return availability.weekly_availability(tables.kpi, tables.lookups)


def missing_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an accepted site sent no rows, which row-level rules miss."""
    tables = Warehouse(spark, data_dir)
    return outages.reporting_gaps(tables.kpi, tables.register, tables.unsync)


def expected_site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the register's accepted sites that reported in each hour."""
    tables = Warehouse(spark, data_dir)
    return outages.coverage_of_register(tables.kpi, tables.register, tables.unsync)


def unsync_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily unsync sheets into continuous intervals and count the failures in each."""
    tables = Warehouse(spark, data_dir)
    return outages.unsynced_periods(tables.kpi, tables.unsync)


def coverage_dips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a region's reporting sites fell well below the recent peak, or to zero."""
    return outages.regional_dips(Warehouse(spark, data_dir).kpi)


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that repeatedly have simultaneous blackouts."""
    return shared_outages.group_sites(
        shared_outages.find_blackouts(Warehouse(spark, data_dir).kpi)
    )


def daily_finding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify site findings as new, persisting, cleared or silent relative to the previous day."""
    tables = Warehouse(spark, data_dir)
    return quality.finding_changes(tables.kpi, tables.lookups)


def chronic_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's ten most persistently failing sites of the past week, for every day."""
    tables = Warehouse(spark, data_dir)
    return quality.persistent_problem_sites(tables.kpi, tables.lookups)


def regional_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality by technology, region and day, with subtotals."""
    tables = Warehouse(spark, data_dir)
    return quality.quality_rollup(tables.kpi, tables.lookups)


def trusted_network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily regional traffic, throughput and availability from validated readings."""
    tables = Warehouse(spark, data_dir)
    return quality.trusted_kpis(tables.kpi, tables.lookups)


def kpi_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each KPI's distribution drift from the previous week, per run day and region."""
    return drift.distribution_drift(Warehouse(spark, data_dir).kpi)


def busy_hour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily busy hour and whether its readings passed the rules."""
    return busy_hours.find_busy_hours(Warehouse(spark, data_dir).kpi)


def frozen_payload_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck feeds that repeat the same plausible payload for consecutive hours."""
    return payload.find_stuck_runs(_load_site_hours(spark, data_dir, "payload"))


def payload_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate short payload gaps in each series so that traffic totals are not understated."""
    return payload.interpolate_gaps(_load_site_hours(spark, data_dir, "payload"))


def payload_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload outliers relative to the site's median for that hour of the day."""
    return payload.find_payload_outliers(_load_site_hours(spark, data_dir, "payload"))


def clipped_payload_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's payload mean and standard deviation with outliers removed."""
    return payload.clipped_baselines(_load_site_hours(spark, data_dir, "payload"))


def network_hour_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit network-wide hourly throughput factors, controlling for each site's baseline."""
    return hour_factors.fit_hour_factors(
        _load_site_hours(spark, data_dir, "throughput")
    )


def approx_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the number of reporting sites per hour, for charts over long histories."""
    return sketches.estimate_coverage(Warehouse(spark, data_dir).kpi)


def approx_affected_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many sites failed each rule in the past week, from stored daily sketches."""
    tables = Warehouse(spark, data_dir)
    store = scratch_store(spark, "failure-sketches")
    daily_sketches = sketches.store_failure_sketches(tables.kpi, tables.register, store)
    return sketches.estimate_affected_sites(daily_sketches)


def approx_kpi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each KPI per region, as a basis for plausibility limits."""
    return sketches.estimate_quantiles(Warehouse(spark, data_dir).kpi)


def approx_flooding_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: site names with far more rows in a day than one site can produce."""
    return sketches.estimate_heavy_hitter_sites(Warehouse(spark, data_dir).kpi)
