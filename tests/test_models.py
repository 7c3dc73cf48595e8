"""Model tests: holdout accuracy, data leakage, and detection of synthetic patterns."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from mastwatch.catalog import discover_queries
from mastwatch.config import DEFAULTS
from mastwatch.models import queries
from mastwatch.models.level_shifts import find_level_shifts
from mastwatch.models.profiles import cluster_profiles, build_daily_profiles
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.sources.lookups import HOUR_COLUMNS
from mastwatch.sources.warehouse import Warehouse
from tests.builders import (
    DEAD,
    HEALTHY,
    NO_THROUGHPUT,
    SCHEMAS,
    timestamp_at,
    counter_row,
    day,
    make_df,
    kpi_row,
    read_rows,
    register_row,
    write_warehouse,
)
from tests.comparison import query_duckdb_rows, collect_sorted_rows

LAST_DAY = "(SELECT max(run_day) FROM kpi_hourly)"
EDGE_CASE_LAST_DAY = day(4)


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels, bool)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def mean_abs_log_error(pairs) -> float:
    return np.mean([abs(math.log(estimate / actual)) for estimate, actual in pairs])


def copy_warehouse_with_updates(
    data_dir: str, folder, table: str, predicate, **updates
) -> str:
    """Copy a warehouse, updating the rows of `table` that match `predicate`."""
    tables = {name: read_rows(data_dir, name) for name in SCHEMAS}
    tables[table] = [row | updates if predicate(row) else row for row in tables[table]]
    return write_warehouse(folder, **tables)


def is_dated_last_day(row: dict) -> bool:
    return row["kpi_time"] is not None and row["kpi_time"].date() >= EDGE_CASE_LAST_DAY


def assert_same_predictions(left_df, right_df, key_length: int) -> None:
    """Assert that predictions (the last column) match for keys present in both DataFrames."""
    left, right = (
        {row[:key_length]: row[-1] for row in collect_sorted_rows(df)}
        for df in (left_df, right_df)
    )
    common_keys = left.keys() & right.keys()
    assert len(common_keys) > 20
    assert all(left[key] == pytest.approx(right[key], rel=1e-6) for key in common_keys)


@pytest.mark.parametrize(
    "name",
    [n for n, q in discover_queries().items() if q.__module__ == queries.__name__],
)
def test_empty_history_returns_no_rows(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


def test_unsync_classifier_beats_missing_cell_count_baseline(spark, sample_dir):
    examples_sql = f"""
        SELECT file_id, line_no, site, kpi_time, coalesce(any_flagged, false)::INT,
            avg(list_sum(missing::INT[]))
        FROM readings LEFT JOIN sync_hours USING (run_day, site_id, kpi_time)
        WHERE run_day = {LAST_DAY} AND site_id IS NOT NULL AND kpi_time::DATE = run_day
            AND kpi_time = date_trunc('hour', kpi_time)
        GROUP BY ALL
    """
    expected = query_duckdb_rows(examples_sql, sample_dir)
    scored = collect_sorted_rows(queries.unsync_classifier(spark, sample_dir))
    assert [row[:5] for row in scored] == [row[:5] for row in expected]
    assert all(0 <= row[5] <= 1 for row in scored)
    labels = [row[4] for row in expected]
    baseline_auc = area_under_curve([row[5] for row in expected], labels)
    assert area_under_curve([row[5] for row in scored], labels) >= baseline_auc + 0.05


def test_unsync_classifier_does_not_leak_holdout_labels(spark, awkward_dir, tmp_path):
    all_flagged = dict.fromkeys(HOUR_COLUMNS, 1)
    modified_dir = copy_warehouse_with_updates(
        awkward_dir,
        tmp_path,
        "unsync_matrix",
        lambda row: row["run_day"] >= EDGE_CASE_LAST_DAY,
        **all_flagged,
    )
    assert_same_predictions(
        *(queries.unsync_classifier(spark, d) for d in (awkward_dir, modified_dir)), 2
    )


def test_issue_risk_beats_persistence_baseline(spark, sample_dir):
    outcomes_sql = f"""
        SELECT site, tech, bool_or(failing AND NOT dead AND run_day = {LAST_DAY} - 1),
            bool_or(failing AND NOT dead AND run_day = {LAST_DAY})
        FROM readings WHERE site IS NOT NULL
        GROUP BY site, tech HAVING bool_or(run_day = {LAST_DAY} - 1)
    """
    scored = collect_sorted_rows(queries.next_day_issue_risk(spark, sample_dir))
    assert [row[:4] for row in scored] == query_duckdb_rows(outcomes_sql, sample_dir)
    _, _, previous_labels, labels, risk_scores = zip(*scored)
    assert 0 <= min(risk_scores) and max(risk_scores) <= 1
    assert (
        area_under_curve(risk_scores, labels)
        >= area_under_curve(previous_labels, labels) + 0.02
    )


def test_issue_risk_does_not_leak_target_day_rows(spark, sample_dir, tmp_path):
    [(target_day,)] = query_duckdb_rows(f"SELECT {LAST_DAY}", sample_dir)
    healthy_kpis = dict.fromkeys(DEFAULTS.kpi_columns, "100")
    modified_dir = copy_warehouse_with_updates(
        sample_dir,
        tmp_path,
        "kpi_hourly",
        lambda row: row["run_day"] == target_day,
        **healthy_kpis,
    )
    results = (
        queries.next_day_issue_risk(spark, data_dir)
        for data_dir in (sample_dir, modified_dir)
    )
    assert_same_predictions(*results, key_length=2)


def test_throughput_imputation_beats_site_median_baseline(spark, sample_dir):
    expected_sql = f"""
        SELECT site, tech, kpi_time, if(throughput > 0, 'holdout', 'imputed'),
            nullif(throughput, 0),
            median(throughput) FILTER (throughput > 0 AND kpi_time < {LAST_DAY})
                OVER (PARTITION BY site, tech)
        FROM site_hours WHERE payload > 0
        QUALIFY coalesce(throughput, 0) = 0 OR kpi_time >= {LAST_DAY}
    """
    expected = query_duckdb_rows(expected_sql, sample_dir)
    estimated = collect_sorted_rows(queries.throughput_imputation(spark, sample_dir))
    assert [row[:5] for row in estimated] == [row[:5] for row in expected]
    assert all(0 < row[5] < math.inf for row in estimated)
    eval_rows = [
        (prediction[5], row[5], row[4])
        for prediction, row in zip(estimated, expected)
        if row[4] and row[5]
    ]
    assert mean_abs_log_error(
        (e, a) for e, _, a in eval_rows
    ) <= 0.6 * mean_abs_log_error((m, a) for _, m, a in eval_rows)


def test_imputation_does_not_leak_holdout_throughput(spark, awkward_dir, tmp_path):
    updates = {DEFAULTS.kpi_columns[0]: "7777", DEFAULTS.kpi_columns[3]: "7777"}
    modified_dir = copy_warehouse_with_updates(
        awkward_dir, tmp_path, "kpi_hourly", is_dated_last_day, **updates
    )
    results = (
        queries.throughput_imputation(spark, data_dir)
        for data_dir in (awkward_dir, modified_dir)
    )
    assert_same_predictions(*results, key_length=3)


def test_imputation_handles_unseen_sites_and_technologies(spark, tmp_path):
    rows = [
        kpi_row("old", 0, g4=DEAD),
        kpi_row("new", 24, NO_THROUGHPUT, DEAD, NO_THROUGHPUT),
    ]
    imputed_df = queries.throughput_imputation(
        spark, write_warehouse(tmp_path, kpi_hourly=rows)
    )
    estimates_by_tech = dict(collect_sorted_rows(imputed_df, "tech", "estimate_kbps"))
    assert estimates_by_tech == pytest.approx({2: 100, 4: 42}, rel=0.01)


def test_forecast_beats_site_median_baseline(spark, sample_dir):
    expected_sql = f"""
        SELECT site, tech, kpi_time, payload, usual
        FROM (SELECT site, tech, median(payload) AS usual FROM site_hours
              WHERE payload > 0 AND kpi_time < {LAST_DAY} GROUP BY ALL)
        CROSS JOIN (SELECT {LAST_DAY} + to_hours(h) AS kpi_time FROM range(24) AS t(h))
        LEFT JOIN site_hours USING (site, tech, kpi_time)
    """
    expected = query_duckdb_rows(expected_sql, sample_dir)
    forecast = collect_sorted_rows(queries.payload_forecast(spark, sample_dir))
    assert [row[:4] for row in forecast] == [row[:4] for row in expected]
    assert all(0 < row[4] < math.inf for row in forecast)
    eval_rows = [
        (prediction[4], row[4], row[3])
        for prediction, row in zip(forecast, expected)
        if row[3]
    ]
    assert mean_abs_log_error(
        (f, a) for f, _, a in eval_rows
    ) <= 0.4 * mean_abs_log_error((m, a) for _, m, a in eval_rows)


def test_forecast_does_not_leak_target_day_payload(spark, awkward_dir, tmp_path):
    updates = {
        technology.payload.column: "7777" for technology in DEFAULTS.technologies
    }
    modified_dir = copy_warehouse_with_updates(
        awkward_dir, tmp_path, "kpi_hourly", is_dated_last_day, **updates
    )
    assert_same_predictions(
        *(queries.payload_forecast(spark, d) for d in (awkward_dir, modified_dir)), 3
    )


def test_clustering_beats_peak_hour_baseline(spark, sample_dir, store):
    hourly_means_sql = """
        SELECT site, list(mean ORDER BY hour)
        FROM (SELECT site, hour(kpi_time) AS hour, avg(payload) AS mean FROM site_hours
              WHERE tech = 4 AND payload > 0 GROUP BY ALL)
        GROUP BY site HAVING count(*) = 24
    """
    expected_sites, means = zip(*query_duckdb_rows(hourly_means_sql, sample_dir))
    profiles = np.array(means) / np.sum(means, axis=1, keepdims=True)
    site_hours_df = to_site_hours(Warehouse(spark, sample_dir).kpi)
    assignments = collect_sorted_rows(
        cluster_profiles(build_daily_profiles(site_hours_df), store)
    )
    sites, peak_hours, clusters, distances = map(np.array, zip(*assignments))
    assert tuple(sites) == expected_sites and list(peak_hours) == list(
        profiles.argmax(axis=1)
    )

    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    _, stored_centroids = zip(
        *collect_sorted_rows(store.read("cluster_profiles"), "cluster", "mean_profile")
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(stored_centroids, centroids)
    assert np.allclose(distances, centroid_distances[range(len(sites)), clusters])
    assert np.mean(centroid_distances.argmin(axis=1) == clusters) >= 0.99

    peak_groups = [
        profiles[peak_hours // 6 == quarter] for quarter in set(peak_hours // 6)
    ]
    baseline_inertia = sum(
        np.sum((group - group.mean(axis=0)) ** 2) for group in peak_groups
    )
    assert np.sum(distances**2) <= baseline_inertia


def test_clustering_separates_profiles_with_same_peak_hour(spark, store):
    def make_payload(secondary_peak, hour):
        return str(1000 if hour == 20 else 900 if hour == secondary_peak else 10)

    rows = [
        kpi_row(
            f"{secondary_peak}-{replica}",
            hour,
            g4=("50", make_payload(secondary_peak, hour), "100"),
        )
        for secondary_peak in range(3)
        for replica in range(2)
        for hour in range(24)
    ]
    clusters_df = cluster_profiles(
        build_daily_profiles(to_site_hours(make_df(spark, "kpi_hourly", rows))), store
    )
    assert sorted(Counter(collect_sorted_rows(clusters_df, "cluster")).values()) == [
        2,
        2,
        2,
    ]
    assert max(collect_sorted_rows(clusters_df, "distance")) == (pytest.approx(0),)


def test_detects_level_shifts_and_ignores_outages_weekends_dips_and_drift(spark):
    rng = random.Random(8)
    factors = {
        "lost sector": lambda hour: 0.66 if hour >= 24 * 10 else 1,
        "new unit": lambda hour: 1024 if hour >= 24 * 12 + 4 else 1,
        "new carrier on a weekend": lambda hour: 1.6 if hour >= 24 * 7 else 1,
        "outage": lambda hour: 0 if 24 * 8 <= hour < 24 * 13 else 1,
        "short dip": lambda hour: 0.3 if 24 * 9 <= hour < 24 * 11 else 1,
        "slow growth": lambda hour: 1.01 ** (hour / 24),
        "spiky": lambda hour: 30 if hour % 17 == 0 else 1,
    }

    def make_payload(site, hour):
        seasonality = (2 + math.sin(hour * math.pi / 12)) * (
            0.55 if timestamp_at(hour).weekday() >= 5 else 1
        )
        return f"{500 * seasonality * factors[site](hour) * rng.lognormvariate(0, 0.15):.2f}"

    rows = [
        kpi_row(s, h, ("50", make_payload(s, h), "100"))
        for s in factors
        for h in range(24 * 21)
    ]
    shifts_df = find_level_shifts(
        to_site_hours(make_df(spark, "kpi_hourly", rows), ["payload"])
    )
    assert collect_sorted_rows(
        shifts_df, "site", "tech", "shift_day", "kind", "factor"
    ) == [
        ("lost sector", 2, day(10), "drop", pytest.approx(0.66, rel=0.1)),
        ("new carrier on a weekend", 2, day(7), "rise", pytest.approx(1.6, rel=0.1)),
        ("new unit", 2, day(12), "unit_change", pytest.approx(1024, rel=0.1)),
    ]
    for (_, detected_time), expected_hour in zip(
        collect_sorted_rows(shifts_df, "site", "first_hour"), (240, 168, 292)
    ):
        assert (
            timestamp_at(expected_hour - 2)
            <= detected_time
            <= timestamp_at(expected_hour + 2)
        )


def test_shift_onset_uses_adjacent_sparse_day_but_does_not_cross_gap(spark):
    missing_hours = {
        "sparse": range(24 * 9, 24 * 9 + 16),
        "gap": range(24 * 10, 24 * 11),
    }
    shift_hour = 24 * 9 + 20
    rows = [
        kpi_row(site, hour, ("50", "100" if hour < shift_hour else "200", "100"))
        for site in missing_hours
        for hour in range(24 * 21)
        if hour not in missing_hours[site]
    ]
    shifts_df = find_level_shifts(
        to_site_hours(make_df(spark, "kpi_hourly", rows), ["payload"])
    )
    assert collect_sorted_rows(shifts_df, "site", "shift_day", "first_hour") == [
        ("gap", day(11), timestamp_at(24 * 11)),
        ("sparse", day(10), timestamp_at(shift_hour)),
    ]


def test_incidents_are_bounded_and_count_each_finding_once(spark, any_dir):
    incidents_df = queries.finding_cause_groups(spark, any_dir)
    totals = collect_sorted_rows(incidents_df.groupBy("run_day").sum("findings"))
    assert totals == query_duckdb_rows(
        "SELECT run_day, count(*) FROM findings GROUP BY run_day", any_dir
    )
    assert all(
        number <= 20 for (number,) in collect_sorted_rows(incidents_df, "incident")
    )


def test_identifies_root_causes_of_injected_faults(spark, tmp_path):
    site_ids = [f"{region}{number:04d}" for region in "TK" for number in range(12)]
    table_by_site = {
        site: "counters_2g_nsn" if int(site[1:]) < 4 else "counters_2g_huawei"
        for site in site_ids
    }
    power_outage = {(site, hour): DEAD for site in site_ids[:12] for hour in (3, 4)}
    bad_release = {
        (site, 15): NO_THROUGHPUT
        for site in site_ids
        if table_by_site[site].endswith("nsn")
    }
    isolated_faults = {("K0007", 9): DEAD, ("K0008", 20): NO_THROUGHPUT}
    faults = power_outage | bad_release | isolated_faults

    tables = {
        "kpi_hourly": [kpi_row("K0009", None, DEAD)],
        "counters_2g_nsn": [],
        "counters_2g_huawei": [],
    }
    for site, hour in ((site, hour) for site in site_ids for hour in range(24)):
        reading = faults.get((site, hour), HEALTHY)
        tables["kpi_hourly"].append(kpi_row(site, hour, reading))
        tables[table_by_site[site]].append(
            counter_row(table_by_site[site], site, hour, int(reading != DEAD))
        )
    data_dir = write_warehouse(
        tmp_path, site_register=list(map(register_row, site_ids)), **tables
    )

    incidents_df = queries.finding_cause_groups(spark, data_dir)
    impact_columns = ["first_hour", "last_hour", "findings", "sites"]
    assert collect_sorted_rows(
        incidents_df, "incident", "cause", "scope", *impact_columns, "main_rule"
    ) == [
        (
            1,
            "regional_burst",
            "T",
            timestamp_at(3),
            timestamp_at(4),
            24,
            12,
            "all_kpis",
        ),
        (
            2,
            "vendor_burst",
            "nsn",
            timestamp_at(15),
            timestamp_at(15),
            8,
            8,
            "throughput",
        ),
        (
            3,
            "kpi_processing",
            "huawei",
            timestamp_at(20),
            timestamp_at(20),
            1,
            1,
            "throughput",
        ),
        (4, "no_evidence", "network", None, None, 1, 1, "all_kpis"),
        (
            5,
            "sites_down",
            "network",
            timestamp_at(9),
            timestamp_at(9),
            1,
            1,
            "all_kpis",
        ),
    ]


def test_identifies_persistent_faults_and_small_shared_outages(spark, tmp_path):
    site_ids = [f"T{number:04d}" for number in range(7)]
    null_reading = (None, None, None)
    outage_hours = {(site, hour) for site in site_ids[:3] for hour in (3, 4, 5)} | {
        ("T0003", 9),
        ("T0003", 10),
    }
    rows = [kpi_row("T0006_POOL", hour % 24, NO_THROUGHPUT) for hour in range(120)]
    counters = []
    for site, hour in ((site, hour) for site in site_ids[:6] for hour in range(24)):
        reading_2g = DEAD if (site, hour) in outage_hours else HEALTHY
        reading_3g = null_reading if (site, hour) == ("T0005", 20) else HEALTHY
        rows.append(
            kpi_row(
                site,
                hour,
                reading_2g,
                reading_3g,
                null_reading if site == "T0004" else HEALTHY,
            )
        )
        counters.append(
            counter_row("counters_2g_nsn", site, hour, int(reading_2g != DEAD))
        )
    register = list(map(register_row, site_ids))
    tables = {
        "kpi_hourly": rows,
        "site_register": register,
        "counters_2g_nsn": counters,
    }

    incidents_df = queries.finding_cause_groups(
        spark, write_warehouse(tmp_path, **tables)
    )
    assert collect_sorted_rows(
        incidents_df, "incident", "cause", "scope", "findings", "sites", "worst_site"
    ) == [
        (1, "flooded_name", "network", 120, 1, "T0006_POOL"),
        (2, "not_in_service", "4G", 24, 1, "T0004"),
        (3, "shared_outage", "T", 9, 3, "T0000"),
        (4, "sites_down", "network", 2, 1, "T0003"),
        (5, "measurements_lost", "nsn", 1, 1, "T0005"),
    ]
