"""Track acceptance periods per site and technology as an SCD Type 2 history table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit, nullif

from mastwatch.algorithms.runs import merge_intervals
from mastwatch.config import DEFAULTS, Settings
from mastwatch.days import get_last_run_day
from mastwatch.operators.exclusions import accepted_technologies
from mastwatch.sources.store import TableStore

REGISTER_HISTORY = "register_history"

_NEWEST_SNAPSHOT = "newest_register_snapshot"


def merge_register_history(
    snapshots: DataFrame, store: TableStore, settings: Settings = DEFAULTS
) -> None:
    """Merge register snapshots into the history table, opening, extending and closing periods.

    A period is open (null ``valid_to``) if it includes the latest snapshot merged so far.
    Earlier snapshots are not reread. Merges are idempotent, and late snapshots can fill gaps.
    """
    keys = ["site_id", "tech"]
    periods = (
        accepted_technologies(snapshots, settings)
        .filter("site_id IS NOT NULL")
        .selectExpr(*keys, "run_day AS first", "run_day AS last")
    )
    with store.update() as txn:
        if REGISTER_HISTORY in txn:
            existing_periods = txn.read(REGISTER_HISTORY).selectExpr(
                *keys,
                "valid_from AS first",
                "date_add(valid_from, day_count - 1) AS last",
            )
            periods = periods.unionByName(existing_periods)
        candidate_days = (get_last_run_day(snapshots), txn.notes.get(_NEWEST_SNAPSHOT))
        latest_day = max((str(day) for day in candidate_days if day), default=None)
        txn.notes[_NEWEST_SNAPSHOT] = latest_day

        history = merge_intervals(periods, keys).select(
            *keys,
            col("first").alias("valid_from"),
            nullif("last", lit(latest_day).cast("date")).alias("valid_to"),
            (datediff("last", "first") + 1).alias("day_count"),
        )
        txn.replace(REGISTER_HISTORY, history)
