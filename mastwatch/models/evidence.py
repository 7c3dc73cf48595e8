"""Enrich findings with evidence from related tables and the site's other readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.compose import case_by_key
from mastwatch.functions.identifiers import extract_region
from mastwatch.functions.times import hour_number
from mastwatch.operators.counters import (
    VendorTables,
    union_counter_tables,
    with_node_site,
)
from mastwatch.operators.rules import fails, screen_readings
from mastwatch.operators.scope import count_by_exclusion_stage
from mastwatch.operators.site_hours import SERIES
from mastwatch.operators.vendors import vendor_history, with_vendor
from mastwatch.sources.lookups import Lookups

_SERIES_DAY_KEYS = ["run_day", *SERIES]


def findings_with_evidence(
    kpi: DataFrame,
    lookups: Lookups,
    counters: VendorTables,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count ``findings`` per run, site, technology, rule and time, and add these columns.

    ``hour``, ``region``, ``vendor``  When and where the findings occurred.
    ``blank``            Whether all three measures were null, as opposed to zero.
    ``counter_traffic``  Whether the counters show traffic in that hour; null if there are none.
    ``readings``         The number of readings for the site and technology in that run.
    ``blank_share``      The cumulative fraction of blank readings up to and including that run.

    A technology without its own counters falls back to the traffic of the site's other
    technologies, and to the vendor of the oldest technology that has counters.
    """
    blank = _is_blank(col("rule") == "all_kpis").alias("blank")
    finding_counts = (
        count_by_exclusion_stage(kpi, lookups, settings, blank)
        .filter("findings > 0")
        .select(*_SERIES_DAY_KEYS, "rule", "site_id", "kpi_time", "blank", "findings")
    )
    return (
        with_vendor(finding_counts, _combined_vendor_history(counters, settings))
        .withColumns(
            {"hour": hour_number("kpi_time"), "region": extract_region("site_id")}
        )
        .transform(
            join_hot_keys,
            _counter_traffic(counters, settings),
            ["site_id", "hour"],
            "left",
        )
        .withColumn("counter_traffic", _traffic_with_fallback(counters))
        .select(*finding_counts.columns, "hour", "region", "vendor", "counter_traffic")
        .transform(join_hot_keys, _reporting_stats(kpi, settings), _SERIES_DAY_KEYS)
    )


def _is_blank(fails_all_kpis: Column) -> Column:
    return fails_all_kpis & coalesce(*MEASURES).isNull()


def _combined_vendor_history(counters: VendorTables, settings: Settings) -> DataFrame:
    history = vendor_history(counters, settings)
    techs_with_counters = {feed.tech for feed in counters}
    oldest_tech_history = history.filter(col("tech") == min(techs_with_counters))
    for tech in sorted(set(settings.techs) - techs_with_counters):
        history = history.unionByName(oldest_tech_history.withColumn("tech", lit(tech)))
    return history


def _counter_traffic(counters: VendorTables, settings: Settings) -> DataFrame:
    has_traffic = col("volume_kbit") > 0
    traffic_by_tech = (
        bool_or(when(col("tech") == tech, has_traffic)).alias(f"traffic_{tech}g")
        for tech in sorted({feed.tech for feed in counters})
    )
    return (
        with_node_site(union_counter_tables(counters), settings)
        .groupBy("site_id", hour_number("kpi_time").alias("hour"))
        .agg(bool_or(has_traffic).alias("any_traffic"), *traffic_by_tech)
    )


def _traffic_with_fallback(counters: VendorTables) -> Column:
    traffic_by_tech = {feed.tech: col(f"traffic_{feed.tech}g") for feed in counters}
    return case_by_key(col("tech"), traffic_by_tech).otherwise(col("any_traffic"))


def _reporting_stats(kpi: DataFrame, settings: Settings) -> DataFrame:
    window = Window.partitionBy(*SERIES).orderBy("run_day")
    blank_count = count_if(_is_blank(fails("all_kpis")))
    return (
        screen_readings(kpi, settings)
        .groupBy(*_SERIES_DAY_KEYS)
        .agg(count("*").alias("readings"), blank_count.alias("blanks"))
        .withColumn(
            "blank_share", F.sum("blanks").over(window) / F.sum("readings").over(window)
        )
        .drop("blanks")
    )
