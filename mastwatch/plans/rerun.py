"""Reprocess one day's findings to include late-arriving exports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.operators.findings import find_findings
from mastwatch.operators.readings import union_exports
from mastwatch.plans.report import RUN_DAY_PARTITION, sort_by_day_and_rule, write_report
from mastwatch.sources.lookups import Lookups
from mastwatch.sources.store import Snapshot, TableStore
from mastwatch.sources.warehouse import Warehouse
from mastwatch.validation import InputError


def store_findings(
    kpi: DataFrame, lookups: Lookups, store: TableStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the findings for all days, partitioned by ``run_day``."""
    return store.publish(
        "findings",
        sort_by_day_and_rule(find_findings(kpi, lookups, settings)),
        RUN_DAY_PARTITION,
    )


def filter_unloaded_records(records: DataFrame, kpi: DataFrame, day: date) -> DataFrame:
    """Return records from files not yet loaded into ``kpi`` for the given day."""
    loaded_file_ids = kpi.filter(col("run_day") == day).select("file_id").distinct()
    return join_hot_keys(records, loaded_file_ids, ["file_id"], "left_anti")


def rerun_day(
    day: date,
    kpi: DataFrame,
    late_records: DataFrame,
    lookups: Lookups,
    store: TableStore,
    settings: Settings = DEFAULTS,
    counters: Warehouse | None = None,
) -> None:
    """Recompute and overwrite a day's findings from its existing and late-arriving records.

    If the store contains a full report, the day's other tables are also recomputed to keep them
    consistent. Other days' partitions are not modified, and the rerun is idempotent.
    """
    day_records = union_exports([kpi, late_records], settings).filter(
        col("run_day") == day
    )
    with store.update() as txn:
        if "findings" not in txn:
            raise InputError(f"{store.path} holds no findings to redo")
        if "summary" in txn:
            write_report(txn, day_records, lookups, [day], settings, counters)
        else:
            findings = find_findings(day_records, lookups.for_days([day]), settings)
            txn.replace(
                "findings", sort_by_day_and_rule(findings), RUN_DAY_PARTITION, [day]
            )


def compare_findings(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare finding counts for each day, technology and rule that has findings in ``after``."""
    keys = ["run_day", "tech", "rule"]
    before_df = before.read("findings").selectExpr(*keys, "false AS is_current")
    after_df = after.read("findings").selectExpr(*keys, "true AS is_current")
    return (
        before_df.unionByName(after_df)
        .groupBy(*keys)
        .agg(
            count_if(~col("is_current")).alias("findings_before"),
            count_if("is_current").alias("findings_after"),
        )
        .filter("findings_after > 0")
    )
