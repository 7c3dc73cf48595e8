"""Maintain the latest KPI row per site and hour by upserting corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from mastwatch.algorithms.latest import get_latest_rows
from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import list_days
from mastwatch.operators.readings import ARRIVAL_ORDER, clean_rows
from mastwatch.sources.store import TableStore, repartition_for_write
from mastwatch.workspace import materialize

CURRENT_KPIS = "current_kpis"

_MERGE_KEYS = ["site", "kpi_time"]


def merge_current_kpis(
    batch: DataFrame, store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Upsert a batch into the current KPI table, keyed by site and hour.

    The table is partitioned by ``kpi_day``, and only affected partitions are read and rewritten.
    Only existing rows with a matching key are deduplicated against the batch; the rest are copied.
    The latest delivery replaces the entire row, so merges are idempotent and order-independent.
    """
    updates = (
        clean_rows(batch, settings)
        .dropna(subset=_MERGE_KEYS)
        .select(*_MERGE_KEYS, *settings.kpi_columns, *ARRIVAL_ORDER)
        .withColumn("kpi_day", to_date("kpi_time"))
    )
    with store.update() as txn:
        if CURRENT_KPIS not in txn:
            txn.replace(CURRENT_KPIS, _keep_latest_rows(updates), ["kpi_day"])
            return
        existing_day_updates = updates.filter(
            col("kpi_day").isin(txn.partitions(CURRENT_KPIS))
        )
        keys = materialize(
            existing_day_updates.select(*_MERGE_KEYS, "kpi_day").distinct(),
            "corrected-keys",
        )
        affected_days = list_days(keys, "kpi_day")
        existing = txn.read(CURRENT_KPIS, affected_days)
        latest = _keep_latest_rows(
            updates.unionByName(existing.join(keys, _MERGE_KEYS, "left_semi"))
        )
        merged = latest.unionByName(existing.join(keys, _MERGE_KEYS, "left_anti"))
        txn.replace(CURRENT_KPIS, merged, ["kpi_day"], affected_days)


def _keep_latest_rows(df: DataFrame) -> DataFrame:
    return repartition_for_write(
        get_latest_rows(df, _MERGE_KEYS, ARRIVAL_ORDER), "kpi_day"
    )
