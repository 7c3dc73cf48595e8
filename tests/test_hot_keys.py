"""Test that skew handling returns the same rows regardless of which sites are hot keys."""

import pytest

from mastwatch.algorithms import hot_keys
from mastwatch.algorithms.hot_keys import find_hot_keys, null_safe_isin
from mastwatch.catalog import discover_queries
from mastwatch.functions.compose import create_literal_df
from mastwatch.operators import site_hours
from mastwatch.plans.mending import impute_site_hours
from mastwatch.sources.warehouse import Warehouse
from mastwatch.trends import quality
from tests.builders import (
    DAY,
    DEAD,
    timestamp_at,
    counter_row,
    day,
    kpi_row,
    register_row,
    unsync_row,
    write_warehouse,
)
from tests.comparison import assert_matches_definition


def set_rows_per_task(monkeypatch, num_rows: int) -> None:
    for module in (site_hours, quality):
        monkeypatch.setattr(module, "ROUTED_ROWS_PER_TASK", num_rows)


@pytest.fixture(params=[1, 4, 1000], ids=["all hot", "some hot", "none hot"])
def any_sites_hot(request, monkeypatch):
    set_rows_per_task(monkeypatch, request.param)


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan().executedPlan())


def test_hot_keys_allow_null_and_are_limited_to_most_frequent(spark, monkeypatch):
    counts = create_literal_df(
        spark, [("a", 3), ("a", 3), (None, 9), ("b", 5)], "key STRING, count INT"
    )
    assert find_hot_keys(counts, "key", 5) == (20, [None, "a"])
    assert find_hot_keys(counts.filter("key = 'a'"), "key", 5) == (6, ["a"])
    assert find_hot_keys(counts.filter("key = 'c'"), "key", 5) == (0, [])
    for values, unmatched_count in (([], 4), ([None], 3), (["a"], 2), ([None, "a"], 1)):
        assert counts.filter(~null_safe_isin("key", values)).count() == unmatched_count
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 1)
    assert find_hot_keys(counts, "key", 5) == (20, [None])


def test_skewed_key_is_hot_even_if_it_fits_in_one_task(spark):
    counts = create_literal_df(
        spark, [("a", 2), ("b", 2), ("c", 11)], "key STRING, count INT"
    )
    assert find_hot_keys(counts, "key", 100) == (15, ["c"])


def test_direct_route_scales_task_count_to_bound_task_size(spark):
    counts = spark.range(100_000).selectExpr("string(id) AS site", "1000 AS count")
    (direct_route,) = site_hours.site_routes(counts, "site")
    assert 100_000_000 / direct_route.tasks <= 50_000


@pytest.mark.parametrize(
    "name", ["mended_site_hours", "trusted_network_kpis", "busy_hour_quality"]
)
def test_hot_site_edge_cases_match_query_definition(
    spark, awkward_dir, monkeypatch, name
):
    set_rows_per_task(monkeypatch, 50)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 3)
    query = discover_queries()[name]
    assert_matches_definition(query(spark, awkward_dir), query, awkward_dir)


def test_imputation_aggregates_hot_sites_and_nodes_before_shuffle(
    spark, tmp_path, monkeypatch
):
    set_rows_per_task(monkeypatch, 500)
    folder = write_warehouse(
        tmp_path,
        kpi_hourly=[kpi_row("T0001", 0), *(kpi_row("T0002", 0) for _ in range(1000))],
        counters_2g_nsn=[counter_row("counters_2g_nsn", "T0003A", 0)] * 1000,
    )
    tables = Warehouse(spark, folder)
    assert (
        0
        < count_shuffled_rows(impute_site_hours(tables.kpi, tables.counters(2, 4)))
        < 20
    )


def test_imputation_handles_null_keys_shared_ids_and_duplicates(answer, any_sites_hot):
    def huawei_row(node, hour, volume, own=None):
        return counter_row("counters_2g_huawei", node, hour, volume, own=own)

    def make_series(site, payload):
        return [
            kpi_row(site, 0, ("5", payload, "9")),
            kpi_row(site, 1, ("5", None, "9")),
        ]

    shared_id = [
        *make_series("T0001X", "100") * 2,
        *make_series("T0001Y", "200"),
        kpi_row("T0001X", None),
    ]
    duplicates = [huawei_row("T0001A", 1, 10)] * 2
    near_duplicate = huawei_row("T0001A", 1, 10, own=1)
    unusable = [
        huawei_row("T0001B", 1, 0),
        huawei_row("T0001B", 1, None),
        huawei_row("T0001A", None, 7),
    ]
    unmatched = [
        huawei_row(node, hour, 7)
        for node in (None, "no id", "T0002A")
        for hour in (0, 1)
    ]
    assert answer(
        "mended_site_hours",
        *("site", "kpi_time", "payload", "payload_source"),
        where="tech = 2",
        kpi_hourly=[
            *shared_id,
            *make_series("no id", "100"),
            *make_series(None, "100"),
        ],
        counters_2g_huawei=[
            huawei_row("T0001A", 0, 100),
            *duplicates,
            near_duplicate,
            *unusable,
            *unmatched,
        ],
        counters_2g_nsn=[
            counter_row("counters_2g_nsn", n, 1, 300) for n in ("T0001A", "T0001B")
        ],
    ) == [
        ("T0001X", timestamp_at(0), 100.0, "reported"),
        ("T0001X", timestamp_at(1), 320.0, "counters"),
        ("T0001Y", timestamp_at(0), 200.0, "reported"),
        ("T0001Y", timestamp_at(1), 640.0, "counters"),
        ("no id", timestamp_at(0), 100.0, "reported"),
        ("no id", timestamp_at(1), None, "absent"),
    ]


def make_skewed_day_rows() -> list[dict]:
    """Build one day of hourly rows for ten sites, plus 1,000 rows for a hot site in one hour."""
    regular_rows = [
        kpi_row(f"T{site:04d}X", hour) for site in range(1, 11) for hour in range(24)
    ]
    return [*regular_rows, *(kpi_row("T0000_HUB", 0) for _ in range(1000))]


@pytest.mark.parametrize("partitions", [2, 200])
def test_trusted_kpis_shuffle_readings_once_and_preaggregate_hot_keys(
    spark, tmp_path, monkeypatch, set_conf, partitions
):
    set_rows_per_task(monkeypatch, 300)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.shuffle.partitions", partitions)
    register = [register_row(f"T{site:04d}") for site in range(11)]
    folder = write_warehouse(
        tmp_path, kpi_hourly=make_skewed_day_rows(), site_register=register
    )
    reading_count = 10 * 24 * 3
    shuffled_count = count_shuffled_rows(
        discover_queries()["trusted_network_kpis"](spark, folder)
    )
    assert reading_count < shuffled_count < 1.2 * reading_count


def test_deduplicates_late_and_on_time_readings(answer, any_sites_hot, set_conf):
    def make_reading(site, hour, payload, delivery_hour, run_day=DAY):
        cells = ("10", str(payload), "100")
        return kpi_row(
            site, hour, cells, delivered_at=timestamp_at(delivery_hour), run_day=run_day
        )

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    corrected = [
        make_reading("T0001X", 0, 999, 1),
        make_reading("T0001X", 0, 1, 30, day(1)),
    ]
    out_of_order = [
        make_reading("T0002X", 0, 2, 40),
        make_reading("T0002X", 0, 999, 30, day(1)),
    ]
    unsynced = [
        make_reading("T0001X", 1, 999, 40),
        make_reading("T0001X", 1, 4, 30, day(1)),
    ]
    other_valid = [
        *[make_reading("T0001X", 0.5, 8, 2)] * 2,
        make_reading("T0001Y", 0, 16, 1),
    ]
    null_key_rows = [make_reading(site, 0, 999, 1) for site in (None, "no id")]
    null_key_rows += [
        make_reading("T0001X", None, 999, 1),
        make_reading("T0001X", 0, 999, 50, None),
    ]
    register = [
        register_row(site, day(d)) for site in ("T0001", "T0002", None) for d in (0, 1)
    ]
    assert answer(
        "trusted_network_kpis",
        where="tech = 2",
        kpi_hourly=[*corrected, *out_of_order, *unsynced, *other_valid, *null_key_rows],
        site_register=register * 2,
        unsync_matrix=[unsync_row("T0001", {1: 1})],
    ) == [(DAY, "T", 2, 5, 31.0, 10.0, 100.0)]


def test_busy_hour_quality_shuffles_rows_once_and_preaggregates_hot_keys(
    spark, tmp_path
):
    folder = write_warehouse(tmp_path, kpi_hourly=make_skewed_day_rows())
    regular_count = 10 * 24
    shuffled_count = count_shuffled_rows(
        discover_queries()["busy_hour_quality"](spark, folder)
    )
    assert regular_count < shuffled_count < 1.1 * regular_count


def test_busy_hour_quality_handles_null_keys_and_duplicates(answer, any_sites_hot):
    duplicates = [kpi_row("A", 1, ("5", "30", None))] * 2
    corrected = [
        kpi_row("A", 1, ("7", "20", None), run_day=day(2)),
        kpi_row("A", 1, DEAD),
    ]
    off_peak = [
        kpi_row("A", 2, ("9", "10", "100")),
        kpi_row("A", 3, ("9", "inf", "100")),
    ]
    null_key_rows = [kpi_row(None, 1), kpi_row("A", None)]
    assert answer(
        "busy_hour_quality",
        where="tech = 2",
        kpi_hourly=[*duplicates, *corrected, *off_peak, *null_key_rows, kpi_row("", 4)],
    ) == [
        ("", 2, DAY, timestamp_at(4), 100.0, 100.0, 100.0, 1.0, False),
        ("A", 2, DAY, timestamp_at(1), 7.0, 30.0, 0.0, 0.75, True),
    ]
