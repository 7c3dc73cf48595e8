"""Tests for merging vendor counters and joining them to findings."""

import pytest

from mastwatch import InputError
from mastwatch.config import COUNTER_FEEDS
from mastwatch.operators.counters import attach_counters, merge_counters
from mastwatch.operators.rules import find_failures
from tests.builders import NO_THROUGHPUT, timestamp_at, counter_row, make_df, kpi_row
from tests.comparison import collect_sorted_rows


def make_counter_dfs(spark, **rows_by_vendor: list[tuple]) -> dict:
    """Build the 4G counter DataFrames from each vendor's (node, hour, volume) rows."""
    return {
        feed: make_df(
            spark,
            feed.table,
            [counter_row(feed.table, *r) for r in rows_by_vendor.get(feed.vendor, [])],
        )
        for feed in COUNTER_FEEDS
        if feed.tech == 4
    }


def test_duplicate_join_keys_produce_cartesian_product(spark):
    counter_dfs = make_counter_dfs(
        spark,
        ericsson=[("T0001L", 0, volume) for volume in (1, 2)],
        nsn=[("T0001L", 0, volume) for volume in (7, 8, 9)],
    )
    volume_columns = [
        f"{vendor}_volume_kbit" for vendor in ("ericsson", "huawei", "nsn")
    ]
    expected = [
        (ericsson_volume, None, nsn_volume)
        for ericsson_volume in (1, 2)
        for nsn_volume in (7, 8, 9)
    ]
    assert collect_sorted_rows(merge_counters(counter_dfs), *volume_columns) == expected
    assert (
        collect_sorted_rows(
            merge_counters(dict(reversed(counter_dfs.items()))), *volume_columns
        )
        == expected
    )


def test_rows_with_null_join_keys_are_kept_unmatched(spark):
    null_key_rows = [(None, 0, 1), ("T0001L", None, 2)]
    assert (
        merge_counters(
            make_counter_dfs(spark, ericsson=null_key_rows, huawei=null_key_rows)
        ).count()
        == 4
    )


def test_finding_joins_to_every_node_of_its_site(spark):
    kpi_df = make_df(
        spark,
        "kpi_hourly",
        [kpi_row("T0001X", hour, g4=NO_THROUGHPUT) for hour in (0, 1)],
    )
    counter_dfs = make_counter_dfs(
        spark, huawei=[("T0001L", 0, 5), ("T0002L", 0, 6)], nsn=[("x_T0001", 0, 7)]
    )
    joined_df = attach_counters(find_failures(kpi_df), counter_dfs)
    assert collect_sorted_rows(joined_df, "kpi_time", "node", "node_id") == [
        (timestamp_at(0), "T0001L", "T0001L"),
        (timestamp_at(0), "x_T0001", None),
        (timestamp_at(1), None, None),
    ]


def test_merge_accepts_export_headers_and_arbitrary_counter_columns(spark):
    feed = COUNTER_FEEDS[0]
    df = spark.sql(
        f"SELECT 'T0001L' {feed.node_header}, TIMESTAMP_NTZ '2024-03-09' Time, 3 `L.Bits`"
    )
    assert collect_sorted_rows(
        merge_counters({feed: df}), "site_id", "`ericsson_L.Bits`"
    ) == [("T0001", 3)]
    with pytest.raises(
        InputError, match=f"{feed.table} lacks required columns: kpi_time"
    ):
        merge_counters({feed: df.drop("Time")})
