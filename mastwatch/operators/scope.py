"""Aggregate the three lookup tables into one fixed-width row per day and site id.

Joining to this table never causes fan-out, even if a site has duplicate lookup rows, and a single
join provides acceptance, deactivation and sync status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import case_by_key, stack_tables
from mastwatch.operators.exclusions import (
    accepts,
    deactivated_entities,
    deactivation_applies,
)
from mastwatch.operators.readings import with_site_id
from mastwatch.operators.rules import count_failures, find_failures
from mastwatch.operators.sync import hour_masks, mask_covers, with_sync_weight
from mastwatch.sources.lookups import Lookups

SITE_DAY_KEYS = ["run_day", "site_id"]


def aggregate_lookups(lookups: Lookups, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ``run_day`` and ``site_id`` in any lookup. Aggregates are never null.

    ``register_rows``, ``accepting_<N>g`` and ``deactivated_rows`` count lookup rows.
    ``flagged_hours`` and ``unflagged_hours`` are bitmasks of the hours with a flagged or
    unflagged sync cell, respectively.
    """
    acceptance_cols = {
        f"accepting_{t.generation}g": accepts(t).cast("int")
        for t in settings.technologies
    }
    register = lookups.register.withColumns(
        {"register_rows": lit(1), **acceptance_cols}
    )
    tables = [register.select(*SITE_DAY_KEYS, "register_rows", *acceptance_cols)]
    if lookups.deactivated is not None:
        entities = deactivated_entities(lookups.deactivated, settings)
        tables.append(entities.selectExpr(*SITE_DAY_KEYS, "1 AS deactivated_rows"))
    if lookups.unsync is not None:
        tables.append(hour_masks(lookups.unsync, settings))
    combined = stack_tables(tables)

    def agg_or_zero(function: str, name: str) -> Column:
        input_sql = name if name in combined.columns else "0"
        return expr(f"coalesce({function}({input_sql}), 0) AS {name}")

    counts = [
        agg_or_zero("sum", name)
        for name in ("register_rows", *acceptance_cols, "deactivated_rows")
    ]
    masks = [
        agg_or_zero("bit_or", name) for name in ("flagged_hours", "unflagged_hours")
    ]
    return (
        combined.filter("site_id IS NOT NULL")
        .groupBy(*SITE_DAY_KEYS)
        .agg(*counts, *masks)
    )


def site_scope(lookups: Lookups, settings: Settings = DEFAULTS) -> DataFrame:
    """Return lookup counts and per-technology scope flags for each day and listed site id."""

    def build_scope_sql(tech: int) -> str:
        active_sql = (
            "deactivated_rows = 0" if tech in settings.deactivation_techs else "true"
        )
        return f"accepting_{tech}g > 0 AND {active_sql} AS in_scope_{tech}g"

    return aggregate_lookups(lookups, settings).selectExpr(
        *SITE_DAY_KEYS,
        "register_rows",
        "deactivated_rows",
        "bit_count(flagged_hours) AS unsynced_hours",
        *map(build_scope_sql, settings.techs),
    )


def with_scope(
    df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join the aggregated lookups to rows with ``run_day``, ``site_id`` and ``tech``.

    Also adds non-null ``accepting_rows`` and ``deactivated`` columns for each row's technology.
    """
    by_tech = {tech: col(f"accepting_{tech}g") for tech in settings.techs}
    has_deactivation = expr("coalesce(deactivated_rows, 0) > 0")
    return join_hot_keys(
        df, aggregate_lookups(lookups, settings), SITE_DAY_KEYS, "left"
    ).withColumns(
        {
            "accepting_rows": coalesce(case_by_key(col("tech"), by_tech), lit(0)),
            "deactivated": deactivation_applies(settings) & has_deactivation,
        }
    )


def filter_in_scope(
    df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows whose technology is accepted and not deactivated that day, adding scope columns."""
    return with_scope(df, lookups, settings).filter(
        "accepting_rows > 0 AND NOT deactivated"
    )


def filter_accepted(
    df: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows whose technology is accepted in that day's register, without adding columns."""
    return filter_in_scope(df, Lookups(register), settings).select(*df.columns)


def out_of_sync() -> Column:
    """Check whether a row has sync cells and all are flagged. Requires the scope columns."""
    return mask_covers("flagged_hours") & ~mask_covers("unflagged_hours")


def filter_not_excluded(
    df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep rows that are not excluded by any lookup table."""
    return filter_in_scope(df, lookups, settings).filter(~out_of_sync())


def count_accepted_failures(
    kpi: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count ``failures`` per run, accepted site name, technology and rule."""
    counts = count_failures(find_failures(kpi, settings))
    return filter_accepted(with_site_id(counts, settings), register, settings)


def count_by_exclusion_stage(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS, *extra_keys: Column
) -> DataFrame:
    """Count report rows at each exclusion stage per run, site name, time, technology and rule.

    The stages are ``failures``, ``after_register``, ``after_deactivation`` and ``findings``. They
    are computed by multiplying counts, so duplicate lookup rows cause no join fan-out.
    """
    counts = count_failures(find_failures(kpi, settings), "kpi_time", *extra_keys)
    failures = with_site_id(counts, settings)
    if lookups.unsync is None:
        weighted = failures.withColumn("sync_weight", lit(1))
    else:
        weighted = with_sync_weight(failures, lookups.unsync, settings)
    return (
        with_scope(weighted, lookups, settings)
        .withColumn("after_register", expr("failures * accepting_rows"))
        .withColumn("after_deactivation", expr("IF(deactivated, 0, after_register)"))
        .withColumn("findings", expr("after_deactivation * sync_weight"))
    )
