"""Diagnostic queries that show how each distinct raw warehouse value is parsed, with its count.

Use them to inspect the output of the column functions when a site is missing from a report or a
value looks wrong.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from mastwatch.config import DEFAULTS
from mastwatch.functions import cells, times
from mastwatch.functions.compose import stack_tables
from mastwatch.functions.identifiers import node_id_of, site_id_of
from mastwatch.operators.counters import union_counter_tables
from mastwatch.operators.readings import clean_rows, to_readings
from mastwatch.sources.deliveries import UNSYNC_SHEET, delivery_from_lines
from mastwatch.sources.exports import parse_unsync_sheets, sheet_flags
from mastwatch.sources.warehouse import Warehouse


def _count_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("occurrences"))


def _read_kpi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    kpi_df = clean_rows(Warehouse(spark, data_dir).kpi)
    return kpi_df.select(explode(array(*DEFAULTS.kpi_columns)).alias("cell"))


def parse_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip thousands separators from each distinct KPI value that contains a comma."""
    cell_counts = _count_occurrences(
        _read_kpi_cells(spark, data_dir).filter(col("cell").contains(",")), "cell"
    )
    return cell_counts.withColumn("bare", cells.strip_thousands(col("cell")))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct KPI value as a number, or classify it as missing or invalid."""
    return (
        _count_occurrences(_read_kpi_cells(spark, data_dir), "cell")
        .withColumn("number", cells.to_number(col("cell")))
        .withColumn("state", cells.classify_cell(col("cell"), col("number")))
    )


def kbps_to_mbytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert throughput to MB/s (two decimals) and report the source kbps range of each value."""
    mbytes = cells.kbps_to_mbytes(col("throughput")).alias("throughput_mbytes")
    return (
        to_readings(Warehouse(spark, data_dir).kpi)
        .groupBy("tech", mbytes)
        .agg(
            count("*").alias("occurrences"),
            F.min("throughput").alias("min_kbps"),
            F.max("throughput").alias("max_kbps"),
        )
    )


def extract_site_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site id from each name in the KPI table, deactivation list and unsync sheet."""
    warehouse = Warehouse(spark, data_dir)
    names = stack_tables(
        [
            warehouse.kpi.selectExpr("'kpi_hourly' AS source", "site AS name"),
            warehouse.deactivated.selectExpr(
                "'deactivated_list' AS source", "moentityname AS name"
            ),
            warehouse.unsync.selectExpr("'unsync_matrix' AS source", "site_id AS name"),
        ]
    )
    return _count_occurrences(names, "source", "name").withColumn(
        "site_id", site_id_of("name")
    )


def extract_node_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the node id from each node name in the counter tables."""
    nodes = union_counter_tables(Warehouse(spark, data_dir).counters(2, 4))
    return _count_occurrences(nodes, "tech", "vendor", "node").withColumn(
        "node_id", node_id_of("node")
    )


def hour_label_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each hour label in the pending unsync sheets into a timestamp."""
    delivery = delivery_from_lines(
        Warehouse(spark, data_dir).export_lines, UNSYNC_SHEET
    )
    label_counts = _count_occurrences(
        sheet_flags(parse_unsync_sheets(delivery)), "hour_label"
    )
    return label_counts.withColumn(
        "kpi_time", times.hour_label_to_time(col("hour_label"))
    )
