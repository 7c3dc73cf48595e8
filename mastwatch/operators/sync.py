"""Transform the unsync sheet, which has a flag per listed site and hour (1 means out of sync)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.cells import exact_int, to_number
from mastwatch.functions.compose import holds
from mastwatch.functions.identifiers import site_id_of
from mastwatch.functions.times import (
    HOURS_PER_DAY,
    hour_label_to_time,
    hour_of_day,
    hour_start,
    midnight_hour_number,
)
from mastwatch.sources.lookups import HOUR_COLUMNS

OUT_OF_SYNC = 1
FULL_DAY_MASK = (1 << HOURS_PER_DAY) - 1


def is_daily_matrix(unsync: DataFrame) -> bool:
    """Check whether the sheet stores the hours of each ``run_day`` as columns ``h00`` to ``h23``."""
    return set(HOUR_COLUMNS) <= set(unsync.columns)


def is_flagged() -> Column:
    """Check whether ``unsync_flag`` is 1 (out of sync). False for null, 0 and any other value."""
    return col("unsync_flag").eqNullSafe(OUT_OF_SYNC)


def _normalize_sheet(
    unsync: DataFrame, flag_columns: list[str], settings: Settings
) -> DataFrame:
    """Replace site names with site ids and parse the flag columns as integers."""
    dtypes = dict(unsync.dtypes)
    flags = {
        name: exact_int(to_number(col(f"`{name}`").cast("string")))
        for name in flag_columns
        if dtypes[name] != "int"
    }
    return unsync.withColumns(
        {"site_id": site_id_of("site_id", settings.site_id_pattern), **flags}
    )


def daily_flags(matrix: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert daily matrix rows to ``run_day``, ``site_id`` and a 24-element ``flags`` array."""
    sheet = _normalize_sheet(matrix, list(HOUR_COLUMNS), settings)
    return sheet.selectExpr(
        "run_day", "site_id", f"array({', '.join(HOUR_COLUMNS)}) AS flags"
    )


def sync_cells(unsync: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert a sheet in any layout to long format, with one row per cell, including null flags.

    The output columns are ``run_day``, ``site_id``, ``kpi_time`` and ``unsync_flag``.
    """
    keys = ["run_day", "site_id"]
    if "unsync_flag" in unsync.columns:
        cells = _normalize_sheet(unsync, ["unsync_flag"], settings)
        timestamp = col("kpi_time").cast("timestamp_ntz")
    elif is_daily_matrix(unsync):
        by_hour = posexplode("flags").alias("hour", "unsync_flag")
        cells = daily_flags(unsync, settings).select(*keys, by_hour)
        timestamp = hour_start(midnight_hour_number("run_day") + col("hour"))
    else:
        hour_labels = [name for name in unsync.columns if name not in keys]
        cells = _normalize_sheet(unsync, hour_labels, settings).unpivot(
            keys, None, "label", "unsync_flag"
        )
        timestamp = hour_label_to_time(col("label"))
    return cells.select(*keys, timestamp.alias("kpi_time"), "unsync_flag")


def hour_bit() -> Column:
    """Return ``1 << hour`` if ``kpi_time`` is on the hour and within ``run_day``, else null."""
    return call_function("shiftleft", lit(1), hour_of_day("kpi_time", col("run_day")))


def mask_covers(mask_col: str) -> Column:
    """Check whether the row's :func:`hour_bit` is set in a 24-bit hour mask. Never null."""
    return holds((col(mask_col) != 0) & (col(mask_col).bitwiseAND(hour_bit()) != 0))


def hour_masks(unsync: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Encode each sheet row as two 24-bit masks: ``flagged_hours`` and ``unflagged_hours``."""
    if is_daily_matrix(unsync):
        bits = (
            f"IF(flags[{h}] <=> {OUT_OF_SYNC}, {1 << h}, 0)"
            for h in range(HOURS_PER_DAY)
        )
        df = daily_flags(unsync, settings).withColumn(
            "flagged_hours", expr(" | ".join(bits))
        )
        covered_mask = lit(FULL_DAY_MASK)
    else:
        flagged_mask = when(is_flagged(), hour_bit()).otherwise(0)
        df = sync_cells(unsync, settings).withColumn("flagged_hours", flagged_mask)
        covered_mask = hour_bit()
    unflagged_mask = covered_mask - col("flagged_hours")
    return df.select(
        "run_day", "site_id", "flagged_hours", unflagged_mask.alias("unflagged_hours")
    )


def with_sync_weight(
    df: DataFrame, unsync: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``sync_weight``: the number of matching unflagged sync cells, or 1 if no cell matches.

    This is the number of times the row appears in the report, for jobs that only need counts.
    """
    join_keys = ["run_day", "site_id", "kpi_time"]
    weights = (
        sync_cells(unsync, settings)
        .groupBy(*join_keys)
        .agg(count_if(~is_flagged()).alias("sync_weight"))
        .filter("sync_weight != 1")
    )
    return join_hot_keys(df, weights, join_keys, "left").fillna(1, "sync_weight")
