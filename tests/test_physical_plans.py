"""Tests for the physical plan properties required to run at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import explode, lit, sequence

from mastwatch.catalog import discover_queries
from mastwatch.config import DEFAULTS
from mastwatch.days import time_range_filter
from mastwatch.operators.coverage import find_low_coverage
from mastwatch.operators.findings import find_findings
from mastwatch.operators.rules import find_failures
from mastwatch.operators.site_hours import to_site_hours
from mastwatch.plans.mending import impute_site_hours
from mastwatch.sources import deliveries
from mastwatch.sources.warehouse import Warehouse
from mastwatch.trends import payload
from tests.builders import (
    KPI_HEADER,
    timestamp_at,
    make_df,
    kpi_row,
    write_file,
    write_warehouse,
)
from tests.comparison import collect_sorted_rows


def get_physical_plan(df, run: bool = False) -> str:
    """Return the initial physical plan, or execute and return the final AQE plan if `run` is set."""
    execution = df._jdf.queryExecution()
    if run:
        execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def get_plan_for_query(spark, name: str, data_dir: str) -> str:
    return get_physical_plan(discover_queries()[name](spark, data_dir))


def extract_shuffle_keys(plan: str) -> list[str]:
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+", "", plan)
    )


def test_findings_use_single_scan_and_no_python_udfs(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(find_failures(warehouse.kpi))
    plan = get_physical_plan(find_findings(warehouse.kpi, warehouse.lookups))
    assert len(re.findall(r"FileScan parquet \[kpi_time#\d+,site#", plan)) == 1
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)


def test_each_cell_is_parsed_once(spark, sample_dir):
    assert (
        get_plan_for_query(spark, "availability_issues", sample_dir).count("try_cast")
        == 3
    )


def test_file_names_are_parsed_per_block_not_per_line(spark, landing, monkeypatch):
    monkeypatch.setattr(deliveries, "materialize", lambda df, label: df)
    write_file(landing, "a.csv", ["banner", KPI_HEADER])
    blocks_df = deliveries.read_delivery(
        spark, str(landing), deliveries.KPI_EXPORT
    ).parts
    per_block_plan, _, per_line_plan = get_physical_plan(blocks_df).rpartition(
        "HashAggregate"
    )
    assert "split(" in per_block_plan and "split(" not in per_line_plan


def test_header_detection_shuffles_one_row_per_block(spark, landing, monkeypatch):
    monkeypatch.setattr(deliveries, "materialize", lambda df, label: df)
    write_file(landing, "a.csv", ["banner", KPI_HEADER])
    blocks_df = deliveries.read_delivery(
        spark, str(landing), deliveries.KPI_EXPORT
    ).parts
    before_shuffle = re.sub(r"#\d+L?", "", get_physical_plan(blocks_df)).rpartition(
        "Exchange"
    )[2]
    assert "keys=[_path, _block, _block_bytes]" in before_shuffle
    assert not re.search("Sort|collect_list", before_shuffle)


@pytest.mark.parametrize(
    ("name", "shrinking"),
    [
        ("regional_quality_rollup", "HashAggregate"),
        ("trusted_network_kpis", "WindowGroupLimit"),
    ],
)
def test_readings_are_reduced_before_first_shuffle(
    spark, sample_dir, set_conf, name, shrinking
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    above_scan = get_plan_for_query(spark, name, sample_dir).partition(
        "FileScan parquet [kpi_time"
    )[0]
    assert shrinking in above_scan.rpartition("Exchange")[2]


def test_diagnosis_pushes_time_filter_down_to_counter_scans(
    spark, sample_dir, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    warehouse = Warehouse(spark, sample_dir)
    for counters_df in warehouse.counters(
        4, times=time_range_filter(warehouse.kpi)
    ).values():
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(kpi_time",
            get_physical_plan(counters_df),
        )


def test_coverage_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(find_low_coverage(Warehouse(spark, sample_dir).kpi))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        "run_day",
        "kpi_time",
        "site",
        DEFAULTS.malformed_column,
    }
    assert "PushedFilters: [IsNotNull(kpi_time)]" in plan


@pytest.mark.parametrize(
    ("name", "combined_by", "partitioned_by"),
    [
        ("outage_episodes", "site, tech, _groupingexpression", "site, tech"),
        ("frozen_payload_runs", "site, kpi_time", "site"),
        ("payload_anomalies", "site, kpi_time", "site"),
        ("clipped_payload_baseline", "site, kpi_time", "site"),
        ("payload_level_shifts", "site, kpi_time", "site"),
    ],
)
def test_time_series_are_aggregated_then_repartitioned_once(
    spark, sample_dir, name, combined_by, partitioned_by
):
    plan = re.sub(r"#\d+", "", get_plan_for_query(spark, name, sample_dir))
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert shuffle_keys == [partitioned_by, combined_by]


def test_imputation_shuffles_kpi_and_counter_rows_once(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    plan = get_physical_plan(
        impute_site_hours(warehouse.kpi, warehouse.counters(2, 4)), run=True
    )
    assert extract_shuffle_keys(plan) == ["site_id", "site_id"]
    assert "Broadcast" not in plan


def test_busy_hour_query_shuffles_once(spark, tmp_path):
    data_dir = write_warehouse(
        tmp_path, kpi_hourly=[kpi_row(site, 0) for site in "ABC"]
    )
    assert extract_shuffle_keys(
        get_plan_for_query(spark, "busy_hour_quality", data_dir)
    ) == ["site"]


def test_busy_hour_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, set_conf, capsys
):
    set_conf("spark.sql.adaptive.enabled", "false")
    discover_queries()["busy_hour_quality"](spark, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("rows", [10_000_000, 100_000_000])
def test_partition_count_scales_with_input_size(spark, rows):
    kpi_df = spark.range(rows).selectExpr(
        "string(id DIV 24) AS site",
        "make_timestamp_ntz(2024, 3, 1, int(id % 24), 0, 0) AS kpi_time",
        "DATE '2024-03-01' AS run_day",
        *(f"'1' AS {column}" for column in DEFAULTS.kpi_columns),
    )
    plan = get_physical_plan(to_site_hours(kpi_df, ["payload"]))
    (num_partitions,) = re.findall(r"hashpartitioning\(site#\d+, (\d+)\)", plan)
    assert rows / int(num_partitions) <= 200_000


def test_stuck_run_detection_filters_rare_payloads_before_grouping(spark, monkeypatch):
    consecutive_runs_spy = Mock(wraps=payload.consecutive_runs)
    monkeypatch.setattr(payload, "consecutive_runs", consecutive_runs_spy)
    series = [1, 7, 7, 7, 2, 5, 5, 7, 3]
    rows = [
        kpi_row("A", hour, ("100", str(kb), "100")) for hour, kb in enumerate(series)
    ]
    site_hours_df = to_site_hours(
        make_df(spark, "kpi_hourly", rows), ["payload"], techs=[2]
    )
    assert collect_sorted_rows(payload.find_stuck_runs(site_hours_df)) == [
        ("A", 2, timestamp_at(1), timestamp_at(3), 3, 7.0)
    ]
    assert (
        collect_sorted_rows(consecutive_runs_spy.call_args.args[0], "payload")
        == [(7.0,)] * 4
    )
    assert collect_sorted_rows(
        payload.find_stuck_runs(site_hours_df, min_hours=2), "payload"
    ) == [(5.0,), (7.0,)]
    assert payload.find_stuck_runs(site_hours_df, min_hours=1).count() == 6


def test_single_technology_check_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        find_failures(Warehouse(spark, sample_dir).kpi, techs=[4]).select("rule")
    )
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", scanned_columns) == list(DEFAULTS.kpi_columns[6:])


@pytest.mark.parametrize(
    "name", ["chronic_sites", "failure_review_sample", "trusted_network_kpis"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_plan_for_query(spark, name, sample_dir)
    )


def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, sample_dir, tmp_path, set_conf
):
    warehouse = Warehouse(spark, sample_dir)
    hot_site_df = warehouse.kpi.filter("site = 'T0000_HUB' AND run_day = '2024-02-28'")
    replicated_df = hot_site_df.withColumn(
        "line_no", explode(sequence(lit(1), lit(300)))
    )
    warehouse.kpi.unionByName(replicated_df).repartition(8).write.parquet(
        f"{tmp_path}/kpi"
    )
    kpi_df = spark.read.parquet(f"{tmp_path}/kpi")
    expected_count = find_findings(kpi_df, warehouse.lookups).count()

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10KB")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10KB")
    findings_df = find_findings(kpi_df, warehouse.lookups)
    plan = get_physical_plan(findings_df, run=True)
    assert "Broadcast" not in plan and plan.count("SortMergeJoin(skew=true)") == 2
    assert findings_df.count() == expected_count
