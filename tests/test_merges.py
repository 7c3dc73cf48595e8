"""Test that incremental merges are idempotent and independent of batch boundaries and order."""

from pyspark.sql.functions import col

from mastwatch.config import DEFAULTS
from mastwatch.plans import queries
from mastwatch.plans.current_kpis import CURRENT_KPIS, merge_current_kpis
from mastwatch.plans.register_history import REGISTER_HISTORY, merge_register_history
from mastwatch.sources.warehouse import Warehouse
from tests.builders import (
    NO_THROUGHPUT,
    timestamp_at,
    day,
    make_df,
    kpi_row,
    register_row,
)
from tests.comparison import assert_matches_definition, collect_sorted_rows


def test_kpi_upsert_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, store
):
    kpi = Warehouse(spark, awkward_dir).kpi
    for file_id in (3, 1, 2, 3):
        merge_current_kpis(kpi.filter(col("file_id") == file_id), store)
    stored = store.read(CURRENT_KPIS).drop("kpi_day")
    assert_matches_definition(stored, queries.kpi_latest_upsert, awkward_dir)


def test_late_correction_rewrites_only_affected_partition(spark, store):
    def merge_rows(*rows):
        merge_current_kpis(make_df(spark, "kpi_hourly", list(rows)), store)
        return store.snapshot().folders(CURRENT_KPIS)

    first_day_dir, second_day_dir = merge_rows(
        kpi_row("T0001", 0), kpi_row("T0001", 24)
    )
    correction = kpi_row(
        "T0001", 0, NO_THROUGHPUT, delivered_at=timestamp_at(50), run_day=day(2)
    )
    malformed = kpi_row(
        "T0001", 24, g4=("-,1", "1", "1"), delivered_at=timestamp_at(50), run_day=day(2)
    )
    partition_dirs = merge_rows(correction, malformed)
    assert second_day_dir in partition_dirs and first_day_dir not in partition_dirs
    stored = collect_sorted_rows(
        store.read(CURRENT_KPIS), "kpi_time", DEFAULTS.kpi_columns[0]
    )
    assert stored == [(timestamp_at(0), None), (timestamp_at(24), "100")]


def test_register_history_is_independent_of_snapshot_order(spark, awkward_dir, store):
    register = Warehouse(spark, awkward_dir).register
    for offset in (0, 2, 5, 5, 4, 1):
        merge_register_history(register.filter(col("run_day") == day(offset)), store)
    stored = store.read(REGISTER_HISTORY)
    assert_matches_definition(stored, queries.register_history_merge, awkward_dir)


def test_merge_opens_extends_and_closes_validity_periods(spark, store):
    def merge_snapshot(offset, **dates):
        snapshot = make_df(
            spark, "site_register", [register_row("T1", day(offset), **dates)]
        )
        merge_register_history(snapshot, store)
        periods = store.read(REGISTER_HISTORY).filter("tech = 2")
        return collect_sorted_rows(periods, "valid_from", "valid_to", "day_count")

    assert merge_snapshot(0) == [(day(0), None, 1)]
    assert merge_snapshot(1) == [(day(0), None, 2)]
    assert merge_snapshot(2, soac_date_2g=None) == [(day(0), day(1), 2)]
    assert merge_snapshot(3) == [(day(0), day(1), 2), (day(3), None, 1)]
