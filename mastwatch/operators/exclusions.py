"""Filter out excluded rows using the lookup tables for each row's ``run_day``.

These joins implement the report's semantics: a row appears once per qualifying lookup row, so
duplicate lookup rows produce duplicate findings. :mod:`mastwatch.operators.scope` applies the same
checks without join fan-out.

The lookups grow with the number of sites and days, so no broadcast hints are used. Input rows are
always on the left of an inner, left or anti join, where AQE can split skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hour,
    lit,
    to_date,
    when,
)

from mastwatch.algorithms.joins import forget_partitioning
from mastwatch.config import DEFAULTS, Settings, Technology
from mastwatch.functions.compose import any_of, case_by_key, stack_tables
from mastwatch.functions.identifiers import site_id_of
from mastwatch.functions.times import is_on_the_hour
from mastwatch.operators.sync import (
    daily_flags,
    is_daily_matrix,
    is_flagged,
    sync_cells,
)
from mastwatch.sources.lookups import Lookups


def accepts(technology: Technology) -> Column:
    """Check whether a register row has an acceptance date for any band of the technology.

    Any non-null value counts as a date. A technology with no bands is always accepted.
    """
    has_date_sql = " OR ".join(
        f"`{name}` IS NOT NULL" for name in technology.acceptance_dates
    )
    return expr(has_date_sql or "true")


def accepts_any(settings: Settings = DEFAULTS) -> Column:
    """Check whether a register row accepts at least one technology."""
    return any_of(map(accepts, settings.technologies))


def accepted_technologies(
    register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode each register row into one row per accepted ``tech``."""
    techs = array(*(when(accepts(t), t.generation) for t in settings.technologies))
    return register.withColumn("tech", explode(techs)).filter("tech IS NOT NULL")


def deactivated_entities(
    deactivated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return deactivated entities with a non-null name, extracting ``site_id`` from that name."""
    site_id = site_id_of("moentityname", settings.site_id_pattern)
    return deactivated.filter("moentityname IS NOT NULL").withColumn("site_id", site_id)


def _join_lookup(
    df: DataFrame, lookup: DataFrame, condition: Column, how: str, settings: Settings
) -> DataFrame:
    """Join on ``run_day``, ``site_id`` and ``condition``, keeping the join keys from ``df``."""
    lookup = forget_partitioning(lookup, "site_id")
    lookup = lookup.withColumnsRenamed(
        {"run_day": "_listed_day", "site_id": "_listed_id"}
    )
    equality_op = "<=>" if settings.match_null_keys else "="
    keys_match = expr(f"run_day = _listed_day AND site_id {equality_op} _listed_id")
    return df.join(lookup, keys_match & condition, how).drop(
        "_listed_day", "_listed_id"
    )


def _accepts_row(settings: Settings) -> Column:
    by_tech = {
        technology.generation: accepts(technology)
        for technology in settings.technologies
    }
    return case_by_key(col("tech"), by_tech)


def deactivation_applies(settings: Settings = DEFAULTS) -> Column:
    """Check whether the deactivation list applies to the row's technology."""
    return col("tech").isin(*settings.deactivation_techs)


def deactivated_sites(
    deactivated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct ``run_day`` and ``site_id`` pairs in the deactivation list."""
    return (
        deactivated_entities(deactivated, settings)
        .select("run_day", "site_id")
        .distinct()
    )


def keep_accepted_sites(
    df: DataFrame, register: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Inner join each row to the register rows that accept its technology, adding their dates."""
    lookup = register.select("run_day", "site_id", *settings.acceptance_dates)
    return _join_lookup(df, lookup, _accepts_row(settings), "inner", settings)


def exclude_deactivated(
    df: DataFrame, deactivated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Drop rows for sites with a deactivated entity, if deactivation applies to the technology."""
    sites = deactivated_sites(deactivated, settings)
    return _join_lookup(
        df, sites, deactivation_applies(settings), "left_anti", settings
    )


def match_deactivated(
    df: DataFrame, deactivated: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows that :func:`exclude_deactivated` drops, joined to each matching entity."""
    entities = deactivated_entities(deactivated, settings)
    return _join_lookup(df, entities, deactivation_applies(settings), "inner", settings)


def keep_sites_in_scope(
    df: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply :func:`keep_accepted_sites` and :func:`exclude_deactivated`, joining ``df`` once."""
    if lookups.deactivated is None:
        return keep_accepted_sites(df, lookups.register, settings)
    register = lookups.register.select("run_day", "site_id", *settings.acceptance_dates)
    sites = deactivated_sites(lookups.deactivated, settings)
    # A left join would be equivalent, but the planner estimates its size as the product of its
    # inputs and would then choose df as the smaller side to broadcast.
    lookup = stack_tables(
        _join_lookup(register, sites, lit(True), how, settings).withColumn(
            "_off", lit(is_deactivated)
        )
        for how, is_deactivated in (("left_semi", True), ("left_anti", False))
    )
    is_active = ~(col("_off") & deactivation_applies(settings))
    return _join_lookup(
        df, lookup, _accepts_row(settings) & is_active, "inner", settings
    ).drop("_off")


def exclude_unsynced(
    df: DataFrame, unsync: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join rows to their sync cells, adding ``unsync_flag``, and drop flagged matches.

    Unmatched rows are kept once with a null flag. A daily matrix is joined in wide format and the
    hour is selected afterwards, which shuffles 1/24 as many rows as unpivoting it. Spark cannot
    split skewed partitions on the right side of a left join, so identical sheet rows are
    deduplicated before the join and replicated after it.
    """

    def join_deduplicated(sheet: DataFrame, condition: Column) -> DataFrame:
        deduplicated = sheet.groupBy(*sheet.columns).agg(count("*").alias("_copies"))
        return _join_lookup(df, deduplicated, condition, "left", settings)

    if is_daily_matrix(unsync):
        same_day = when(is_on_the_hour("kpi_time"), to_date("kpi_time")) == col(
            "_listed_day"
        )
        flags_by_day = daily_flags(unsync, settings).withColumnRenamed(
            "flags", "_flags"
        )
        flag = get("_flags", hour("kpi_time"))
        joined = join_deduplicated(flags_by_day, same_day).withColumn(
            "unsync_flag", flag
        )
    else:
        cells = sync_cells(unsync, settings).withColumnRenamed(
            "kpi_time", "_listed_time"
        )
        joined = join_deduplicated(cells, col("kpi_time") == col("_listed_time"))
    explode_copies = expr(
        "explode(array_repeat(true, int(coalesce(_copies, 1)))) AS _copy"
    )
    in_sync = joined.filter(~is_flagged()).select("*", explode_copies)
    return in_sync.drop("_flags", "_listed_time", "_copies", "_copy")
