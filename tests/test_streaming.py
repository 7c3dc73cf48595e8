"""Streams give the batch result whatever the order, the batches and the restarts."""

import os
import time
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from mastwatch import Settings
from mastwatch.config import COUNTER_FEEDS
from mastwatch.sources.filesystem import Folder
from mastwatch.sources.warehouse import Warehouse
from mastwatch.streaming import findings, network, queries, sites
from mastwatch.streaming.daily_state import Reach, with_kpi_day
from mastwatch.streaming.exports import start_export_ingest
from mastwatch.streaming.runtime import stream_counters, stream_table
from tests.builders import (
    DEAD,
    KPI_HEADER,
    NO_THROUGHPUT,
    timestamp_at,
    counter_row,
    day,
    export_line,
    make_df,
    kpi_row,
    register_row,
    write_file,
    write_table,
    write_warehouse,
)
from tests.comparison import collect_sorted_rows

# For each query: its table, and how to start it from a KPI stream, a warehouse and an output.
STREAMS = {
    queries.stream_findings: (
        "findings",
        lambda kpi, w, out: findings.start_findings(kpi, w.lookups, out),
    ),
    queries.stream_counter_attach: (
        "pairs",
        lambda kpi, w, out: findings.start_counter_pairs(
            kpi, stream_counters(w, 4), out
        ),
    ),
    queries.stream_hourly_coverage: (
        "coverage",
        lambda kpi, w, out: network.start_hourly_coverage(kpi, out),
    ),
    queries.stream_failure_rates: (
        "failure_rates",
        lambda kpi, w, out: network.start_failure_rates(kpi, out),
    ),
    queries.stream_site_summary: (
        "site_summary",
        lambda kpi, w, out: sites.start_site_summary(kpi, w.lookups, out),
    ),
    queries.stream_site_status: (
        "site_status",
        lambda kpi, w, out: sites.start_site_status(kpi, out),
    ),
    queries.stream_outage_alerts: (
        "alerts",
        lambda kpi, w, out: sites.start_outage_alerts(kpi, w.register, out),
    ),
}


def backdate(path: Path, days: int) -> None:
    written = time.time() - days * 24 * 3600
    os.utime(path, (written, written))


@pytest.fixture
def arrive(spark, tmp_path):
    """Add a file of rows to a table's folder, and open that folder as a stream."""
    numbers = count()

    def add_file(rows: list[dict], table: str = "kpi_hourly", days_old: int = 0):
        path = tmp_path / table / f"{next(numbers)}.parquet"
        write_table(path, table, rows)
        backdate(path, days_old)
        return stream_table(spark, str(tmp_path / table), files_per_batch=1)

    return add_file


def run_stream_until_failure(start, monkeypatch, after_publishing: bool) -> None:
    """Run a stream that fails just before, or just after, its first batch becomes visible."""
    create_text = Folder.create_text

    def failing(*args):
        if after_publishing:
            create_text(*args)
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", failing)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start().awaitTermination()


def test_a_checkpoint_that_does_not_fit_the_tables_is_refused(store, arrive):
    with store.update() as draft:
        draft.notes["last_batch"] = 5
    with pytest.raises(StreamingQueryException, match="does not belong to the tables"):
        network.start_hourly_coverage(
            arrive([kpi_row("A", 0)]), store.path
        ).awaitTermination()


def test_a_late_row_clears_the_low_coverage_flag(store, arrive):
    def coverage_after(*rows):
        settings = Settings(coverage_threshold=1)
        network.start_hourly_coverage(
            arrive(list(rows)), store.path, settings
        ).awaitTermination()
        return collect_sorted_rows(
            store.read("coverage"), "kpi_time", "site_count", "row_count", "is_low"
        )[0]

    weeks_later = kpi_row("A", 500)
    assert coverage_after(kpi_row("A", 0), kpi_row(None, 0), weeks_later) == (
        timestamp_at(0),
        1,
        2,
        True,
    )
    assert coverage_after(kpi_row("A", 0), kpi_row("B", 0)) == (
        timestamp_at(0),
        2,
        4,
        False,
    )


def test_alerts_are_raised_at_the_third_hour_and_fused_by_a_late_row(
    spark, store, arrive
):
    register = make_df(
        spark, "site_register", [register_row("T0001", day(n)) for n in (0, 1)]
    )

    def alerts_after(*hours):
        stream = arrive([kpi_row("T0001X", hour, DEAD) for hour in hours])
        sites.start_outage_alerts(stream, register, store.path).awaitTermination()
        return collect_sorted_rows(
            store.read("alerts"), "first_hour", "alert_hour", "last_hour"
        )

    assert alerts_after(21, 22) == []
    assert alerts_after(23) == [(timestamp_at(21), timestamp_at(23), timestamp_at(23))]
    assert alerts_after(25, 26, 27) == [
        (timestamp_at(21), timestamp_at(23), timestamp_at(23)),
        (timestamp_at(25), timestamp_at(27), timestamp_at(27)),
    ]
    assert alerts_after(24) == [(timestamp_at(21), timestamp_at(23), timestamp_at(27))]


def test_rows_over_a_day_late_are_set_aside(store, arrive):
    timely = kpi_row("T0001X", 0, DEAD, delivered_at=timestamp_at(24))
    for rows in (
        [timely, kpi_row("T0002X", 0, delivered_at=timestamp_at(24.001))],
        [timely],
    ):
        network.start_failure_rates(arrive(rows), store.path).awaitTermination()
    assert collect_sorted_rows(store.read("late_rows"), "site") == [("T0002X",)]
    rates = store.read("failure_rates").filter("tech = 2")
    expected = [(timestamp_at(hour), 1, 1) for hour in range(-5, 1)]
    assert (
        collect_sorted_rows(rates, "period_start", "readings", "failing_share")
        == expected
    )


def test_an_unmatched_failure_gives_way_to_counters_that_come_later(store, arrive):
    feed = COUNTER_FEEDS[0]
    kpi = arrive([kpi_row("T0001X", 0, g4=NO_THROUGHPUT)])

    def nodes_after(*rows):
        counters = {feed: arrive(list(rows), feed.table)}
        findings.start_counter_pairs(kpi, counters, store.path).awaitTermination()
        return [node for (node,) in collect_sorted_rows(store.read("pairs"), "node")]

    assert nodes_after(counter_row(feed.table, "T0001L", 9000)) == [None]
    assert nodes_after(counter_row(feed.table, "T0001L", 0)) == ["T0001L"]
    assert nodes_after(counter_row(feed.table, "T0001M", 0)) == ["T0001L", "T0001M"]


def test_each_export_is_loaded_once(spark, landing: Path, store, monkeypatch):
    def start():
        return start_export_ingest(spark, str(landing), store.path, files_per_batch=1)

    # The second and third data lines are damaged on purpose.
    lines = [
        export_line("T0001X", 3),
        export_line("T0002X", 0, g4=("-,1", "1", "1")),
        '"cut',
    ]
    write_file(landing, "first.csv", ["banner", KPI_HEADER, *lines])
    write_file(landing, "old/stray.csv", ["banner", KPI_HEADER, *lines])
    run_stream_until_failure(start, monkeypatch, after_publishing=True)
    write_file(landing, "empty.csv", ["banner", KPI_HEADER], day(1))
    write_file(landing, "copy.csv", ["banner", KPI_HEADER, *lines], day(1))
    backdate(landing / "20240310" / "copy.csv", days=30)
    start().awaitTermination()
    start().awaitTermination()

    assert collect_sorted_rows(store.read("load_log").drop("file_id")) == [
        (day(0), "first.csv", 1, 1, 1, 1, timestamp_at(3), timestamp_at(3)),
        (day(1), "copy.csv", 1, 1, 1, 1, timestamp_at(3), timestamp_at(3)),
        (day(1), "empty.csv", 0, 0, 0, 0, None, None),
    ]
    assert collect_sorted_rows(store.read("kpi"), "run_day", "site") == [
        (day(0), "T0001X"),
        (day(1), "T0001X"),
    ]
    assert store.read("quarantine").count() == 4


def test_hidden_and_empty_exports_are_quarantined_once(spark, landing, store):
    for name in ("a.csv", "_b.csv"):
        write_file(landing, name, ["banner", KPI_HEADER, export_line("T0001X", 0)])
    write_file(landing, "c.csv", [])
    for _ in range(2):
        start_export_ingest(spark, str(landing), store.path).awaitTermination()
    refused = collect_sorted_rows(store.read("quarantine"), "file_name", "reason")
    assert refused == [("_b.csv", "hidden_name"), ("c.csv", "empty_file")]
    assert (store.read("load_log").count(), store.read("kpi").count()) == (3, 1)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_site_summary,
        queries.stream_site_status,
        queries.stream_outage_alerts,
        queries.stream_counter_attach,
    ],
    ids=lambda query: query.__name__,
)
def test_one_more_row_rewrites_only_its_own_bucket_or_day(
    spark, store, arrive, tmp_path, query
):
    names = [f"T000{n}" for n in range(6)]
    register = [register_row(name, day(n)) for n, name in enumerate(names)]
    tables = Warehouse(
        spark, write_warehouse(tmp_path / "tables", site_register=register)
    )
    table, start = STREAMS[query]

    def folders_after(site_hours):
        rows = [
            kpi_row(site, hour, DEAD, g4=NO_THROUGHPUT) for site, hour in site_hours
        ]
        start(arrive(rows), tables, store.path).awaitTermination()
        return set(store.snapshot().folders(table))

    before = folders_after(
        (name, 24 * n + h) for n, name in enumerate(names) for h in range(3)
    )
    after = folders_after([(names[0], 3)])
    assert len(before) > 3 and len(before - after) == len(after - before) == 1


def test_a_batch_reads_only_the_stored_rows_of_its_own_hours(spark, store, arrive):
    rows = [kpi_row("A", hour) for hour in range(48)]
    network.start_hourly_coverage(arrive(rows), store.path).awaitTermination()
    batch = with_kpi_day(make_df(spark, "kpi_hourly", rows[5:6]))
    nearby = Reach.of(batch, "kpi_time").read(store.snapshot(), "seen_sites")
    assert (
        collect_sorted_rows(nearby, "kpi_time") == [(timestamp_at(5),)]
        and len(nearby.inputFiles()) == 1
    )
