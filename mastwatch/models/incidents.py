"""Group each day's findings into incidents by likely root cause.

Each finding is assigned the first matching cause. Its ``scope`` identifies whom to notify or where
to investigate.

==================  =======  =====================================================================
Cause               Scope    Evidence
==================  =======  =====================================================================
flooded_name        network  The site name has too many rows for one site: cells are unmapped.
not_in_service      tech     An accepted technology has always been blank: the register is wrong.
regional_burst      region   Far more sites than usual fail in the same hours. The burst is
vendor_burst        vendor   attributed to the region, the vendor or the whole network,
network_burst       network  whichever has the most anomalous count.
shared_outage       region   A few sites go down and recover together: shared power or backhaul.
measurements_lost   vendor   The reading is blank although the counters show traffic.
kpi_processing      vendor   The reading has incorrect values although the counters show traffic.
sites_down          network  Counters are present and show no traffic: isolated real outages.
no_evidence         network  No counters are available.
==================  =======  =====================================================================
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    greatest,
    lit,
    row_number,
    sqrt,
    struct,
    when,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.algorithms.runs import consecutive_runs
from mastwatch.config import DEFAULTS, RULES, Settings
from mastwatch.days import list_days
from mastwatch.functions.compose import case_by_key, holds
from mastwatch.functions.times import HOURS_PER_DAY, hour_start
from mastwatch.models.evidence import findings_with_evidence
from mastwatch.operators.counters import VendorTables
from mastwatch.operators.vendors import UNKNOWN_VENDOR
from mastwatch.sources.lookups import Lookups
from mastwatch.workspace import materialize

_BURST_SCOPES = {
    "regional_burst": "region",
    "vendor_burst": f"nullif(vendor, '{UNKNOWN_VENDOR}')",
    "network_burst": "'network'",
}
_BURST_KEYS = ["run_day", "hour", "dead"]
_INCIDENT_KEYS = ["run_day", "cause", "scope", "episode"]


@dataclass(frozen=True)
class Thresholds:
    """Detection thresholds for root cause assignment.

    Attributes:
        flood_readings: Readings per run above which a site name is classified as ``flooded_name``.
        blank_share: Minimum fraction of blank readings to classify a technology as not in service.
        burst_sites: Minimum number of sites in a burst.
        shared_outage_sites: Minimum number of sites in a shared outage.
        surprise: Minimum Poisson z-score of the site count in a burst or shared outage. The count
            must also be at least twice its baseline.
    """

    flood_readings: int = 4 * HOURS_PER_DAY
    blank_share: float = 0.9
    burst_sites: int = 4
    shared_outage_sites: int = 3
    surprise: float = 5


DEFAULT_THRESHOLDS = Thresholds()


def assign_causes(
    kpi: DataFrame,
    lookups: Lookups,
    counters: VendorTables,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return finding counts with the incident keys ``cause``, ``scope`` and ``episode``."""
    has_traffic = col("counter_traffic")
    not_in_service = (
        col("blank")
        & (col("blank_share") >= thresholds.blank_share)
        & ~holds(has_traffic)
    )
    is_flooded = col("readings") > thresholds.flood_readings
    persistent_cause = when(is_flooded, "flooded_name").when(
        not_in_service, "not_in_service"
    )
    findings = materialize(
        findings_with_evidence(kpi, lookups, counters, settings).withColumns(
            {"dead": col("rule") == "all_kpis", "standing_cause": persistent_cause}
        ),
        "evidence",
    )

    unclassified = findings.filter("standing_cause IS NULL AND hour IS NOT NULL")
    hours_observed = HOURS_PER_DAY * max(len(list_days(kpi)), 1)
    bursts = _find_bursts(unclassified, hours_observed, thresholds)
    outages = _find_shared_outages(unclassified, hours_observed, thresholds)

    in_burst_scope = " OR ".join(
        f"(b.cause = '{cause}' AND b.scope = {scope})"
        for cause, scope in _BURST_SCOPES.items()
    )
    fallback_cause = (
        when(col("outage").isNotNull(), "shared_outage")
        .when(has_traffic & col("blank"), "measurements_lost")
        .when(has_traffic, "kpi_processing")
        .when(~has_traffic, "sites_down")
        .otherwise("no_evidence")
    )
    scope_by_cause = {
        "not_in_service": format_string("%dG", "tech"),
        **dict.fromkeys(["regional_burst", "shared_outage"], col("region")),
        **dict.fromkeys(
            ["vendor_burst", "measurements_lost", "kpi_processing"], col("vendor")
        ),
    }
    episode_by_cause = {
        "shared_outage": col("outage"),
        **dict.fromkeys(_BURST_SCOPES, col("burst.episode")),
    }
    return (
        join_hot_keys(findings, bursts, _BURST_KEYS, "left")
        .transform(join_hot_keys, outages, [*_BURST_KEYS, "site_id"], "left")
        .withColumn("burst", expr(f"array_max(filter(bursts, b -> {in_burst_scope}))"))
        .withColumn("cause", coalesce("standing_cause", "burst.cause", fallback_cause))
        .withColumn(
            "scope", case_by_key(col("cause"), scope_by_cause).otherwise("network")
        )
        .withColumn("episode", case_by_key(col("cause"), episode_by_cause))
        .drop("standing_cause", "bursts", "burst", "outage")
    )


def _find_anomalous_counts(
    counts: DataFrame, kind: Sequence[str], hours_observed: int, thresholds: Thresholds
) -> DataFrame:
    """Keep ``sites`` counts far above the hourly mean per ``kind``; ``surprise`` is the z-score."""
    site_count = col("sites")
    baseline = col("usual")
    return (
        counts.withColumn(
            "usual", F.sum(site_count).over(Window.partitionBy(*kind)) / hours_observed
        )
        .withColumn("surprise", (site_count - baseline) / sqrt(baseline))
        .filter((site_count >= 2 * baseline) & (col("surprise") >= thresholds.surprise))
    )


def _find_bursts(
    findings: DataFrame, hours_observed: int, thresholds: Thresholds
) -> DataFrame:
    """Return each hour's ``bursts``: at most one per region and vendor, and one for the network.

    Dead and contradictory readings are counted separately. Bursts in consecutive hours form one
    episode.
    """
    stack_args = ", ".join(
        f"'{cause}', {scope}" for cause, scope in _BURST_SCOPES.items()
    )
    unpivot_scopes = f"stack({len(_BURST_SCOPES)}, {stack_args}) AS (cause, scope)"
    group_keys = ["cause", "scope", "dead"]
    hour_window = Window.partitionBy("run_day", *group_keys).orderBy("hour")
    episode_id = col("hour") - row_number().over(hour_window)
    return (
        findings.selectExpr(*_BURST_KEYS, "site", unpivot_scopes)
        .dropna()
        .groupBy("run_day", "hour", *group_keys)
        .agg(count_distinct("site").alias("sites"))
        .transform(_find_anomalous_counts, group_keys, hours_observed, thresholds)
        .filter(col("sites") >= thresholds.burst_sites)
        .withColumn("episode", array(episode_id, col("dead").cast("long")))
        .groupBy(*_BURST_KEYS)
        .agg(
            collect_list(struct("surprise", "cause", "scope", "episode")).alias(
                "bursts"
            )
        )
    )


def _find_shared_outages(
    findings: DataFrame, hours_observed: int, thresholds: Thresholds
) -> DataFrame:
    """Return the site-hours of each ``outage`` whose start and end unusually many sites share."""
    site_keys = ["run_day", "region", "site_id"]
    interval_keys = ["run_day", "region", "first", "last"]
    down_hours = (
        findings.filter("dead AND counter_traffic IS NOT TRUE")
        .select(*site_keys, "hour")
        .distinct()
    )
    outages = consecutive_runs(down_hours, site_keys, "hour").filter("last > first")
    shared_intervals = (
        outages.groupBy(*interval_keys)
        .agg(count("*").alias("sites"))
        .withColumn("length", col("last") - col("first"))
        .transform(
            _find_anomalous_counts, ["region", "length"], hours_observed, thresholds
        )
        .filter(col("sites") >= thresholds.shared_outage_sites)
    )
    return join_hot_keys(
        outages, shared_intervals, interval_keys, "left_semi"
    ).selectExpr(
        "run_day",
        "explode(sequence(first, last)) AS hour",
        "true AS dead",
        "site_id",
        "array(first, last) AS outage",
    )


def summarize_incidents(
    findings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate :func:`assign_causes` output to one row per incident, ranked by size per run."""
    conditions = {
        "with_traffic": col("counter_traffic"),
        **{rule: col("rule") == rule for rule in RULES},
        **{f"in_{tech}g": col("tech") == tech for tech in settings.techs},
    }
    site_totals = findings.groupBy(*_INCIDENT_KEYS, "site").agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.sum("findings").alias("size"),
        *(
            F.sum(when(conditions[name], col("findings")).otherwise(0)).alias(name)
            for name in conditions
        ),
    )
    rule_counts = (struct(F.sum(rule), lit(rule).alias("rule")) for rule in RULES)
    techs = (when(F.sum(f"in_{tech}g") > 0, str(tech)) for tech in settings.techs)
    rank_window = Window.partitionBy("run_day").orderBy(
        desc("findings"), *_INCIDENT_KEYS
    )
    return (
        site_totals.groupBy(*_INCIDENT_KEYS)
        .agg(
            hour_start(F.min("first")).alias("first_hour"),
            hour_start(F.max("last")).alias("last_hour"),
            F.sum("size").alias("findings"),
            count("*").alias("sites"),
            expr("min_by(site, (-size, site))").alias("worst_site"),
            concat_ws(",", *techs).alias("techs"),
            greatest(*rule_counts)["rule"].alias("main_rule"),
            (F.sum("with_traffic") / F.sum("size")).alias("counter_traffic_share"),
        )
        .select(row_number().over(rank_window).alias("incident"), "*")
        .drop("episode")
    )
