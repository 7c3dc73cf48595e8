"""The four KPI consistency rules.

Missing values are treated as 0. Invalid values satisfy no comparison, so they can prevent a rule
from firing but never trigger one.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, explode, expr, lit, when

from mastwatch.config import DEFAULTS, MEASURES, RULES, Settings
from mastwatch.functions.cells import is_missing, may_be_off, to_number
from mastwatch.functions.compose import any_of, holds, with_columns_once
from mastwatch.operators.readings import (
    TEXT_COLUMNS,
    technology_cells,
    split_by_technology,
)

# Rules that detect inconsistent KPIs within a reading, as opposed to a dead reading.
CONTRADICTIONS = ("throughput", "payload", "availability")

_MISSING_COLUMNS = tuple(f"{measure}_missing" for measure in MEASURES)
_FLAG_COLUMNS = tuple(f"fails_{rule}" for rule in RULES)


@cache
def rule_conditions(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return a non-null failure condition per rule. A reading can fail two rules at once."""
    throughput, payload, availability = map(col, MEASURES)

    def missing_or_at_most(measure: str, threshold: float) -> Column:
        return col(f"{measure}_missing") | (col(measure) <= threshold)

    has_throughput = throughput > settings.idle_kbps
    has_payload = payload > 0
    in_use = (
        has_payload | (availability > 0)
        if settings.availability_shows_traffic
        else has_payload
    )
    no_payload = missing_or_at_most("payload", 0)
    unavailable = missing_or_at_most("availability", 0)
    return {
        "throughput": holds(missing_or_at_most("throughput", 0) & in_use),
        "payload": holds(no_payload & has_throughput),
        "availability": holds(unavailable & (has_throughput | has_payload)),
        "all_kpis": holds(
            unavailable
            & no_payload
            & missing_or_at_most("throughput", settings.idle_kbps)
        ),
    }


@cache
def _parsed_cells() -> dict[str, Column]:
    should_parse = col("_wanted")
    parsed = {
        m: when(should_parse, to_number(col(text)))
        for m, text in zip(MEASURES, TEXT_COLUMNS)
    }
    return parsed | {
        m: should_parse & is_missing(col(text))
        for m, text in zip(_MISSING_COLUMNS, TEXT_COLUMNS)
    }


@cache
def _could_fail() -> Column:
    """Build a pre-filter for readings that might fail a rule.

    Every failure requires a value that is missing or at most 0, which rules out most readings.
    """
    return any_of(may_be_off(col(text)) for text in TEXT_COLUMNS)


def _parse(df: DataFrame, should_parse: Column) -> DataFrame:
    return with_columns_once(
        df.withColumn("_wanted", should_parse), _parsed_cells()
    ).drop("_wanted")


def _apply_rules(df: DataFrame, should_parse: Column, settings: Settings) -> DataFrame:
    flags = {
        f"fails_{rule}": condition
        for rule, condition in rule_conditions(settings).items()
    }
    for tech, rule in settings.skipped_rules:
        flags[f"fails_{rule}"] &= col("tech") != tech
    return _parse(df, should_parse).withColumns(flags)


def check_readings(kpi: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a KPI table's readings with ``<measure>_missing`` and ``fails_<rule>`` columns."""
    return _apply_rules(split_by_technology(kpi, settings), lit(True), settings)


def screen_readings(
    kpi: DataFrame, settings: Settings = DEFAULTS, techs: Sequence[int] | None = None
) -> DataFrame:
    """Compute the same failure flags as :func:`check_readings` at little cost beyond the scan.

    Readings that cannot fail are not parsed, so only use the numeric values of failing readings.
    """
    return _apply_rules(
        split_by_technology(kpi, settings, techs), _could_fail(), settings
    )


def failing_readings(
    kpi: DataFrame, settings: Settings = DEFAULTS, techs: Sequence[int] | None = None
) -> DataFrame:
    """Return the checked readings that fail at least one rule."""
    candidates = split_by_technology(kpi, settings, techs).filter(_could_fail())
    return _apply_rules(candidates, lit(True), settings).filter(fails())


def fails(*rules: str) -> Column:
    """Return whether a checked reading fails any of ``rules`` (all rules by default)."""
    return expr(" OR ".join(f"fails_{rule}" for rule in rules or RULES))


def failed_rule_list() -> Column:
    """Return a checked reading's failed rules as a comma-separated string in alphabetical order."""
    return concat_ws(",", *(when(fails(rule), rule) for rule in sorted(RULES)))


def find_failures(
    kpi: DataFrame, settings: Settings = DEFAULTS, techs: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per reading and failed ``rule``, before exclusions. One scan, no shuffle."""
    failed_rule = explode(array(*(when(fails(rule), rule) for rule in RULES)))
    return (
        failing_readings(kpi, settings, techs)
        .withColumn("rule", failed_rule)
        .filter("rule IS NOT NULL")
        .drop(*TEXT_COLUMNS, *_MISSING_COLUMNS, *_FLAG_COLUMNS)
    )


def count_failures(failures: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Count ``failures`` per run, site name, technology, rule and any ``extra_keys``."""
    grouped = failures.groupBy("run_day", "site", "tech", "rule", *extra_keys)
    return grouped.agg(count("*").alias("failures"))


def with_failure_flags(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``dead_<N>g`` and ``failing_<N>g`` to KPI rows without unpivoting by technology."""
    conditions = rule_conditions(settings)
    for technology in settings.technologies:
        tech = technology.generation
        text_cols = dict(zip(TEXT_COLUMNS, technology_cells(technology)))
        enabled_rules = [
            conditions[rule]
            for rule in RULES
            if (tech, rule) not in settings.skipped_rules
        ]
        flags = {
            f"dead_{tech}g": conditions["all_kpis"],
            f"failing_{tech}g": any_of(enabled_rules),
        }
        parsed = _parse(df.withColumns(text_cols), _could_fail())
        df = parsed.withColumns(flags).drop(*TEXT_COLUMNS, *MEASURES, *_MISSING_COLUMNS)
    return df
