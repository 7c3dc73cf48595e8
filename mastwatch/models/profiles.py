"""Cluster sites by daily traffic profile so that each can be compared with its peers."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    from_json,
    lit,
    map_entries,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from mastwatch.functions.times import HOURS_PER_DAY
from mastwatch.sources.store import TableStore
from mastwatch.workspace import checkpoint

Centres = dict[int, list[float]]


def build_daily_profiles(site_hours: DataFrame, tech: int = 4) -> DataFrame:
    """Return ``peak_hour`` and a normalized ``profile`` for sites with traffic in all 24 hours."""
    means = col("means")
    return (
        site_hours.filter((col("tech") == tech) & (col("payload") > 0))
        .groupBy("site", F.hour("kpi_time").alias("hour"))
        .agg(avg("payload").alias("mean"))
        .groupBy("site")
        .agg(sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"))
        .filter(size(means) == HOURS_PER_DAY)
        .withColumn("total", aggregate(means, lit(0.0), lambda acc, x: acc + x))
        .select(
            "site",
            (array_position(means, array_max(means)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(means, lambda mean: mean / col("total")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    store: TableStore,
    num_clusters: int = 4,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each site a ``cluster`` and ``distance``; publish the means as ``cluster_profiles``.

    Runs k-means, initialized by bucketing sites on peak hour. Unlike MLlib's random initialization,
    this is deterministic and can only improve on grouping by peak hour. Each iteration collects one
    mean per cluster. Iteration stops when the fraction of reassigned sites is at most
    ``tolerance``.
    """
    profiles = checkpoint(profiles)
    cluster = floor(col("peak_hour") * num_clusters / HOURS_PER_DAY).cast("int")
    centres, _ = _update_centres(profiles, cluster, cluster)
    while centres:
        previous = cluster
        cluster = _nearest_centre(
            _reseed_empty_cluster(profiles, centres, num_clusters)
        )["cluster"]
        centres, reassigned_fraction = _update_centres(profiles, cluster, previous)
        if reassigned_fraction <= tolerance:
            break

    assignments = profiles.withColumn("cluster", cluster)
    store.publish("cluster_profiles", _mean_profiles(assignments))
    distance = _distance(try_element_at(_centres_as_map(centres), "cluster"))
    return assignments.select(
        "site", "peak_hour", "cluster", distance.alias("distance")
    )


def _mean_profiles(assignments: DataFrame, *aggregates: Column) -> DataFrame:
    means = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    return assignments.groupBy("cluster").agg(
        count("*").alias("sites"), expr(f"array({means}) AS mean_profile"), *aggregates
    )


def _update_centres(
    profiles: DataFrame, cluster: Column, previous: Column
) -> tuple[Centres, float]:
    """Return each cluster's mean and the fraction of sites that changed cluster."""
    assignments = profiles.withColumns({"cluster": cluster, "previous": previous})
    rows = _mean_profiles(
        assignments, expr("count_if(cluster != previous) AS moved")
    ).collect()
    reassigned_fraction = sum(row.moved for row in rows) / max(
        sum(row.sites for row in rows), 1
    )
    return {row.cluster: row.mean_profile for row in rows}, reassigned_fraction


def _reseed_empty_cluster(
    profiles: DataFrame, centres: Centres, num_clusters: int
) -> Centres:
    """Reseed one empty cluster, if any, with the profile farthest from its nearest centre."""
    empty_clusters = [
        cluster for cluster in range(num_clusters) if cluster not in centres
    ]
    if not empty_clusters:
        return centres
    farthest = F.max(struct(_nearest_centre(centres)["distance"], "profile"))
    distance, profile = profiles.agg(farthest).first()[0]
    return {**centres, empty_clusters[0]: profile} if distance > 1e-9 else centres


def _centres_as_map(centres: Centres) -> Column:
    """Encode the centres as one literal so that every iteration reuses the same generated code."""
    parsed_map = from_json(lit(json.dumps(centres)), "map<string, array<double>>")
    return parsed_map.cast("map<int, array<double>>")


def _distance(centre: Column) -> Column:
    squared_diffs = zip_with(
        "profile", centre, lambda share, mean: (share - mean) * (share - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the ``distance`` to the nearest centre and its ``cluster``."""

    def to_candidate(entry: Column) -> Column:
        return struct(
            _distance(entry["value"]).alias("distance"), entry["key"].alias("cluster")
        )

    return array_min(transform(map_entries(_centres_as_map(centres)), to_candidate))
