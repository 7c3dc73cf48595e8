"""Standalone queries for the readers and the CSV export, run against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from mastwatch.operators import readings
from mastwatch.operators.readings import RECORD_COLUMNS
from mastwatch.sources import exports
from mastwatch.sources.deliveries import COUNTER_EXPORT, KPI_EXPORT, delivery_from_lines
from mastwatch.sources.records import rejected_lines
from mastwatch.sources.store import scratch_store
from mastwatch.sources.warehouse import Warehouse


def _parsed_kpi_lines(warehouse: Warehouse) -> DataFrame:
    return exports.parse_kpi_exports(
        delivery_from_lines(warehouse.export_lines, KPI_EXPORT)
    )


def rename_kpi_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from pending KPI exports, with headers mapped to canonical names."""
    parsed_df = _parsed_kpi_lines(Warehouse(spark, data_dir))
    return exports.kpi_records(parsed_df).select(*RECORD_COLUMNS)


def union_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ingested KPI rows with the pending exports by column name."""
    warehouse = Warehouse(spark, data_dir)
    union_df = readings.union_exports(
        [warehouse.kpi, exports.kpi_records(_parsed_kpi_lines(warehouse))]
    )
    return union_df.select(*RECORD_COLUMNS, "delivered_at", "file_name")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rejected lines of pending KPI exports, with their reasons."""
    rejected_df = rejected_lines(_parsed_kpi_lines(Warehouse(spark, data_dir)))
    return scratch_store(spark, "quarantine").publish(
        "quarantine", rejected_df, ["run_day"]
    )


def vendor_counter_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending counter exports as one row per record and counter, with a common node column."""
    delivery = delivery_from_lines(
        Warehouse(spark, data_dir).export_lines, COUNTER_EXPORT
    )
    return exports.counter_values(exports.parse_counter_exports(delivery))


def site_register_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the site register used by the checks: day, site ID and acceptance date per band."""
    return Warehouse(spark, data_dir).register


def deactivated_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deactivation list used by the checks: all entities, regardless of state."""
    return Warehouse(spark, data_dir).deactivated


def unsync_matrix_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unsync sheets used by the checks: hourly flags without the daily total."""
    return Warehouse(spark, data_dir).unsync
