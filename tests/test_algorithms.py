"""Tests comparing the general-purpose algorithms with brute-force results on random input."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from mastwatch.algorithms import medians
from mastwatch.algorithms.as_of import as_of_join
from mastwatch.algorithms.components import connected_components
from mastwatch.algorithms.ranking import add_row_number
from mastwatch.algorithms.runs import consecutive_runs, merge_intervals
from mastwatch.catalog import discover_queries
from mastwatch.trends.shared_outages import group_sites
from tests.builders import timestamp_at, from_arrow
from tests.comparison import assert_matches_definition, collect_sorted_rows


def df_from_rows(spark, rows, *columns):
    return from_arrow(spark, pa.table(dict(zip(columns, map(list, zip(*rows))))))


def find_reference_components(edges) -> dict:
    roots = {node: node for src, dst in edges if src != dst for node in (src, dst)}
    while any(roots[src] != roots[dst] for src, dst in edges if src != dst):
        for src, dst in edges:
            if src != dst:
                roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def test_rows_are_numbered_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(rng.choice("hhhhhhab"), rng.randrange(4), f"site {n}") for n in range(900)]
    df = df_from_rows(spark, rows, "g", "score", "name")
    numbered_df = add_row_number(df, ["g"], [desc("score"), "name"], "n")

    expected = []
    for group in "abh":
        ranked = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        expected += [
            (*row, row_number) for row_number, row in enumerate(ranked, start=1)
        ]
    assert collect_sorted_rows(numbered_df) == sorted(expected)


def test_merged_intervals_match_consecutive_runs(spark):
    rng = random.Random(2)
    starts = [(rng.randrange(5), rng.randrange(-60, 60)) for _ in range(120)]
    intervals = [
        (key, first, first + rng.choice([0, 0, 1, 9])) for key, first in starts
    ]
    steps = {
        (key, step) for key, first, last in intervals for step in range(first, last + 1)
    }
    run_starts = sorted(pair for pair in steps if (pair[0], pair[1] - 1) not in steps)
    run_ends = sorted(pair for pair in steps if (pair[0], pair[1] + 1) not in steps)
    expected = [
        (key, first, last) for (key, first), (_, last) in zip(run_starts, run_ends)
    ]

    merged_df = merge_intervals(
        df_from_rows(spark, intervals, "key", "first", "last"), ["key"]
    )
    runs_df = consecutive_runs(
        df_from_rows(spark, steps, "key", "step"), ["key"], "step"
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(runs_df) == expected


@pytest.mark.parametrize("largest_group", [0, medians.MAX_VALUES_IN_ONE_TASK + 1])
def test_medians_are_exact_on_single_task_and_distributed_paths(spark, largest_group):
    rng = random.Random(3)
    groups = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (*range(1, 45), 3000, 3001)
    }
    groups |= {
        -1: [5.0] * 500,
        -2: [0.0] * 400 + [9.0] * 400,
        -3: [float(n % 3) for n in range(999)],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = df_from_rows(spark, pairs, "key", "value").repartition(7)
    medians_df = medians.compute_exact_medians(
        df, ["key"], "value", largest_group, accuracy=20
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(groups[key]) for key in groups
    }


def test_hour_factors_match_definition_with_distributed_medians(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(medians, "MAX_VALUES_IN_ONE_TASK", 1)
    query = discover_queries()["network_hour_factors"]
    assert_matches_definition(query(spark, awkward_dir), query, awkward_dir)


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(4)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((299, n) for n in range(200, 299)), (999, 999)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    components_df = connected_components(df_from_rows(spark, edges, "one", "other"))
    assert collect_sorted_rows(components_df) == sorted(
        find_reference_components(edges).items()
    )


def test_site_degrees_are_exact_with_region_wide_blackouts(spark, monkeypatch):
    monkeypatch.setattr("mastwatch.trends.shared_outages.BLOCK_WORDS", 2)
    rng = random.Random(5)
    probs_by_region = {"T": [0.9, 0.8, 0.5] + [0.08] * 12, "K": [0.05] * 30}
    blackouts_by_site = {
        f"{region}{number:04d}": {
            start for start, prob in enumerate(probs) if rng.random() < prob
        }
        for region, probs in probs_by_region.items()
        for number in range(150)
    }
    edges = [
        (src, dst)
        for src, dst in combinations(blackouts_by_site, 2)
        if src[0] == dst[0]
        and len(blackouts_by_site[src] & blackouts_by_site[dst]) >= 2
    ]
    roots = find_reference_components(edges)
    degree = defaultdict(int)
    for site in (site for edge in edges for site in edge):
        degree[site] += 1
    expected = [
        (site, root, [*roots.values()].count(root), degree[site])
        for site, root in roots.items()
    ]

    blackouts = [
        (site, site[0], 5 * n, 5 * n + 1)
        for site, starts in blackouts_by_site.items()
        for n in starts
    ]
    groups_df = group_sites(
        df_from_rows(spark, blackouts, "site", "region", "first", "last")
    )
    assert len(set(roots.values())) > 2
    assert collect_sorted_rows(groups_df) == sorted(expected)


def test_as_of_join_has_unbounded_lookback(spark):
    rng = random.Random(6)
    history = {(rng.randrange(4), rng.randrange(-400, 400, 12)): n for n in range(30)}
    lookups = [(n, rng.randrange(5), rng.randrange(-450, 450, 6)) for n in range(400)]

    def get_value_as_of(key, hour):
        prior_hours = [
            change_hour
            for k, change_hour in history
            if k == key and change_hour <= hour
        ]
        return history[key, max(prior_hours)] if prior_hours else None

    left_rows = [(n, key, timestamp_at(hour)) for n, key, hour in lookups]
    left_df = df_from_rows(spark, [*left_rows, (400, 0, None)], "n", "key", "time")
    history_rows = [
        (key, timestamp_at(hour), value) for (key, hour), value in history.items()
    ]
    history_df = df_from_rows(spark, history_rows, "key", "time", "v")
    expected = [(n, get_value_as_of(key, hour)) for n, key, hour in lookups] + [
        (400, None)
    ]
    assert (
        collect_sorted_rows(
            as_of_join(left_df, history_df, ["key"], "time", "v"), "n", "v"
        )
        == expected
    )
