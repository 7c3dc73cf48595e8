"""Queries that run a streaming job over all available warehouse data and return its output."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators.findings import FINDING_COLUMNS
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import scratch_store
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import findings, network, sites
from mastwatch.streaming.runtime import stream_counters, stream_table
from mastwatch.streaming.site_state import SITE_BUCKET


def _stream(warehouse: Warehouse) -> DataFrame:
    return stream_table(warehouse.spark, warehouse.path("kpi_hourly"))


def stream_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report findings as KPI rows arrive, instead of once a day."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-findings")
    findings.start_findings(
        _stream(warehouse), warehouse.lookups, store.path
    ).awaitTermination()
    return store.read("findings").select(*FINDING_COLUMNS)


def stream_counter_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join 4G throughput failures to vendor counters as both arrive on separate streams."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-counter-pairs")
    counters = stream_counters(warehouse, 4)
    findings.start_counter_pairs(
        _stream(warehouse), counters, store.path
    ).awaitTermination()
    return store.read("pairs").select(*findings.PAIR_COLUMNS)


def stream_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reporting sites per hour, with a low-coverage flag that late rows can clear."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-coverage")
    network.start_hourly_coverage(_stream(warehouse), store.path).awaitTermination()
    return store.read("coverage").drop("kpi_day")


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute regional failure rates in six-hour sliding windows, excluding rows over a day late."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-failure-rates")
    network.start_failure_rates(_stream(warehouse), store.path).awaitTermination()
    return store.read("failure_rates").drop("kpi_day")


def stream_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of dead rows per accepted site and technology, across days."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-site-summary")
    lookups = Lookups(warehouse.register, warehouse.deactivated)
    sites.start_site_summary(_stream(warehouse), lookups, store.path).awaitTermination()
    return store.read("site_summary").drop(SITE_BUCKET)


def stream_site_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading and health status of every site and technology."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-site-status")
    sites.start_site_status(_stream(warehouse), store.path).awaitTermination()
    return store.read("site_status").drop(SITE_BUCKET)


def stream_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert whenever an accepted site's technology is down for three consecutive hours."""
    warehouse = Warehouse(spark, data_dir)
    store = scratch_store(spark, "live-outage-alerts")
    sites.start_outage_alerts(
        _stream(warehouse), warehouse.register, store.path
    ).awaitTermination()
    return store.read("alerts").drop("kpi_day")
