"""Validate sketch estimates and samples against exact results."""

import bisect
import math
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from mastwatch.audits.queries import failure_review_sample
from mastwatch.audits.rules import sample_failures
from mastwatch.config import DEFAULTS
from mastwatch.sources.warehouse import Warehouse
from mastwatch.trends import queries, sketches
from tests.builders import DAY, day, make_df, register_row
from tests.comparison import query_duckdb_rows, collect_sorted_rows


def assert_counts_are_close(pairs: list[tuple[int, int]]) -> None:
    """Assert 99% of (estimate, exact) pairs are within max(5%, 2), and all within twice that."""
    errors = [abs(estimate - exact) / max(0.05 * exact, 2) for estimate, exact in pairs]
    assert all(error <= 2 for error in errors)
    assert sum(error > 1 for error in errors) <= 0.01 * len(errors)
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)


def assert_matches_with_approx_counts(
    estimated: list[tuple], exact: list[tuple]
) -> None:
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert_counts_are_close(
        [(row[-1], exact_row[-1]) for row, exact_row in zip(estimated, exact)]
    )


def generate_dead_kpi_df(spark, num_rows: int, site_expr: str, hour_expr: str = "0"):
    """Generate all-zero KPI rows, deriving site and hour from SQL expressions over ``id``."""
    return spark.range(num_rows).selectExpr(
        f"DATE '{DAY}' AS run_day",
        f"timestampadd(HOUR, {hour_expr}, TIMESTAMP_NTZ '{DAY}') AS kpi_time",
        f"{site_expr} AS site",
        *(f"'0' AS {name}" for name in DEFAULTS.kpi_columns),
    )


def test_hourly_coverage_is_within_tolerance(spark, any_dir):
    exact_sql = """
        SELECT kpi_time, count(*), count(DISTINCT site)
        FROM clean_rows WHERE kpi_time IS NOT NULL GROUP BY kpi_time
    """
    estimated = collect_sorted_rows(queries.approx_hourly_coverage(spark, any_dir))
    assert_matches_with_approx_counts(estimated, query_duckdb_rows(exact_sql, any_dir))


def test_high_cardinality_coverage_ignores_duplicates(spark):
    kpi = generate_dead_kpi_df(spark, 400_000, "concat('T', id)", "int(sqrt(id) / 8)")
    estimated = collect_sorted_rows(
        sketches.estimate_coverage(kpi), "kpi_time", "site_estimate", "row_count"
    )
    assert_counts_are_close([row[1:] for row in estimated])
    with_duplicates = collect_sorted_rows(
        sketches.estimate_coverage(kpi.union(kpi)), "kpi_time", "site_estimate"
    )
    assert with_duplicates == [row[:2] for row in estimated]


def test_affected_site_counts_are_within_tolerance(spark, any_dir):
    exact_sql = """
        SELECT d.run_day, t.tech, r.rule, count(site), count(DISTINCT site)
        FROM run_days d CROSS JOIN techs t CROSS JOIN rules r
        LEFT JOIN (FROM failures SEMI JOIN accepting USING (run_day, site_id, tech)) f
            ON f.tech = t.tech AND f.rule = r.rule AND f.run_day BETWEEN d.run_day - 6 AND d.run_day
        GROUP BY ALL
    """
    estimated = collect_sorted_rows(queries.approx_affected_sites(spark, any_dir))
    assert_matches_with_approx_counts(estimated, query_duckdb_rows(exact_sql, any_dir))


def test_sketches_stay_small_and_can_be_stored_incrementally(spark, store):
    register = make_df(
        spark, "site_register", [register_row("T0001", day(n)) for n in (0, 6, 7)]
    )
    for offset, first_id in ((0, 0), (6, 25_000), (7, 50_000), (7, 50_000)):
        kpi = generate_dead_kpi_df(spark, 50_000, f"concat('T0001_', id + {first_id})")
        daily = sketches.store_failure_sketches(
            kpi.withColumn("run_day", lit(day(offset))), register, store
        )
    assert daily.agg(F.max(length("sites"))).first()[0] < 17_000

    weekly = collect_sorted_rows(
        sketches.estimate_affected_sites(daily).filter("tech = 2 AND rule = 'all_kpis'")
    )
    exact = [(0, 50_000, 50_000), (6, 100_000, 75_000), (7, 100_000, 75_000)]
    assert_matches_with_approx_counts(
        weekly, [(day(n), 2, "all_kpis", *counts) for n, *counts in exact]
    )


def test_quantiles_are_within_rank_error_bounds(spark, any_dir):
    exact_sql = """
        SELECT tech, site_id[1], kpi, list_sort(list(value))
        FROM (SELECT *, unnest(['throughput', 'payload', 'availability']) AS kpi,
                  unnest(numbers) AS value
              FROM readings)
        WHERE site_id IS NOT NULL AND value > 0 AND isfinite(value)
        GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in query_duckdb_rows(exact_sql, any_dir)}
    estimated = collect_sorted_rows(queries.approx_kpi_quantiles(spark, any_dir))
    assert [row[:4] for row in estimated] == [
        (*g, p) for g in groups for p in (1, 5, 50, 95, 99)
    ]
    for *group, percentile, size, estimate in estimated:
        values = groups[tuple(group)]
        assert size == len(values)
        assert 100 * bisect.bisect_left(values, estimate) <= (percentile + 0.5) * size
        assert 100 * bisect.bisect_right(values, estimate) >= (percentile - 0.5) * size


def assert_heavy_hitters_detected(estimated: list[tuple], exact_counts: dict) -> None:
    daily_totals = Counter()
    for (run_day, _), count in exact_counts.items():
        daily_totals[run_day] += count
    share = {key: count / daily_totals[key[0]] for key, count in exact_counts.items()}
    assert {key for key in share if share[key] >= 0.02} <= {
        row[:2] for row in estimated
    }
    for run_day, site, total, estimate in estimated:
        assert total == daily_totals[run_day] and share[run_day, site] >= 0.01
        assert abs(estimate - exact_counts[run_day, site]) <= 0.005 * total


def test_detects_heavy_hitter_sites(spark, any_dir):
    exact = query_duckdb_rows(
        "SELECT run_day, site, count(*) FROM clean_rows WHERE site NOT NULL GROUP BY ALL",
        any_dir,
    )
    estimated = collect_sorted_rows(queries.approx_flooding_sites(spark, any_dir))
    assert_heavy_hitters_detected(estimated, {row[:2]: row[2] for row in exact})


def test_detects_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    site_expr = """CASE
        WHEN id % 3 = 0 THEN 'hub' WHEN id < 6100 THEN 'early' WHEN id % 101 = 1 THEN 'near'
        ELSE string(id)
    END"""
    kpi = generate_dead_kpi_df(spark, 200_000, site_expr)
    estimated = collect_sorted_rows(sketches.estimate_heavy_hitter_sites(kpi))
    assert [row[1] for row in estimated] == ["early", "hub"]
    exact = collect_sorted_rows(kpi.groupBy("run_day", "site").count())
    assert_heavy_hitters_detected(estimated, {row[:2]: row[2] for row in exact})


def test_stratified_sample_is_unbiased_with_expected_sizes_and_weights(spark, any_dir):
    exact_sql = """
        SELECT tech, rule, run_day, list_sort(list(DISTINCT [file_id, line_no]))
        FROM failures SEMI JOIN accepting USING (run_day, site_id, tech) GROUP BY ALL
    """
    groups = {row[:3]: row[3] for row in query_duckdb_rows(exact_sql, any_dir)}
    sample = collect_sorted_rows(failure_review_sample(spark, any_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[:3] for row in sample) == {
        g: min(len(lines), 25) for g, lines in groups.items()
    }

    in_first_half = []
    for row in sample:
        lines = groups[row[:3]]
        assert row[-2:] == (len(lines), len(lines) / min(len(lines), 25))
        position = lines.index(list(row[3:5]))
        if len(lines) > 25:
            in_first_half.append(position < len(lines) / 2)
    if num_sampled := len(in_first_half):
        assert abs(sum(in_first_half) / num_sampled - 0.5) <= 0.02 + 2.5 / math.sqrt(
            num_sampled
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    tables = Warehouse(spark, awkward_dir)
    sample = collect_sorted_rows(sample_failures(tables.kpi, tables.register, size=3))
    assert (
        collect_sorted_rows(
            sample_failures(tables.kpi.repartition(5), tables.register, size=3)
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            sample_failures(tables.kpi, tables.register, size=3, seed=1)
        )
        != sample
    )
