"""Data quality trends by day and region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    grouping_id,
    row_number,
    to_date,
    when,
)

from mastwatch.algorithms.hot_keys import find_hot_keys
from mastwatch.algorithms.latest import get_latest_rows
from mastwatch.config import DEFAULTS, FULL_AVAILABILITY, MEASURES, Settings
from mastwatch.days import run_days
from mastwatch.functions.cells import non_negative_or_null
from mastwatch.functions.compose import any_of, holds, stack_tables, with_columns_once
from mastwatch.functions.times import date_sequence, hour_of_day
from mastwatch.operators.readings import (
    ARRIVAL_ORDER,
    clean_rows,
    with_region,
    with_site_id,
)
from mastwatch.operators.rules import (
    check_readings,
    failing_readings,
    fails,
    screen_readings,
)
from mastwatch.operators.scope import (
    SITE_DAY_KEYS,
    count_by_exclusion_stage,
    filter_in_scope,
    filter_not_excluded,
)
from mastwatch.operators.site_hours import ROUTED_ROWS_PER_TASK
from mastwatch.operators.sync import mask_covers
from mastwatch.sources.lookups import Lookups


def finding_changes(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each site's findings with the previous day's run, if there was one.

    A current finding is ``new`` or ``persisting``. One that no longer occurs is ``cleared`` if the
    site still reports, and ``silent`` otherwise.
    """
    days = run_days(kpi)
    comparable_days = days.intersect(days.select(date_add("run_day", 1)))
    day_over_day_expr = """
        stack(2, run_day, findings, 0L, date_add(run_day, 1), 0L, findings)
        AS (run_day, today, before)
    """
    reporting_sites = clean_rows(kpi, settings).selectExpr(
        "run_day", "site", "true AS reports"
    )
    status = (
        when(col("findings_before") == 0, "new")
        .when(col("findings_today") > 0, "persisting")
        .when(col("reports"), "cleared")
        .otherwise("silent")
    )
    return (
        count_by_exclusion_stage(kpi, lookups, settings)
        .filter("findings > 0")
        .selectExpr("site", "tech", "rule", day_over_day_expr)
        .groupBy("run_day", "site", "tech", "rule")
        .agg(
            F.sum("today").alias("findings_today"),
            F.sum("before").alias("findings_before"),
        )
        .join(comparable_days, "run_day", "left_semi")
        .join(reporting_sites.distinct(), ["run_day", "site"], "left")
        .withColumn("status", status)
        .drop("reports")
    )


def persistent_problem_sites(
    kpi: DataFrame,
    lookups: Lookups,
    top_n: int = 10,
    window_days: int = 7,
    min_bad_days: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top sites per run day and region, ranked by failing days in a rolling window."""
    daily_failures = (
        filter_not_excluded(failing_readings(kpi, settings), lookups, settings)
        .groupBy("run_day", "site")
        .count()
    )
    rolling_failures = (
        daily_failures.withColumn(
            "run_day", explode(date_sequence("run_day", window_days))
        )
        .groupBy("run_day", "site")
        .agg(
            count("*").cast("int").alias("bad_days"),
            F.sum("count").alias("bad_readings"),
        )
        .filter(col("bad_days") >= min_bad_days)
        .join(run_days(kpi), "run_day", "left_semi")
    )
    rank_window = Window.partitionBy("run_day", "region").orderBy(
        desc("bad_days"), desc("bad_readings"), "site"
    )
    return (
        with_region(rolling_failures, settings)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("run_day", "region", "position", "site", "bad_days", "bad_readings")
    )


def quality_rollup(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the pass rate of non-excluded readings by technology, region and day, with subtotals.

    ``level`` is the number of those three columns that a row is grouped by.
    """
    # Sync cells exist only for on-the-hour times of the run day, so each site-day pre-aggregates
    # to at most 25 rows per technology.
    has_sync_cells = hour_of_day("kpi_time", col("run_day")).isNotNull()
    hourly_counts = (
        screen_readings(kpi, settings)
        .groupBy(
            "tech",
            "run_day",
            "site",
            when(has_sync_cells, col("kpi_time")).alias("kpi_time"),
        )
        .agg(count("*").alias("size"), count_if(fails()).alias("failing"))
    )
    site_counts = (
        filter_not_excluded(with_site_id(hourly_counts, settings), lookups, settings)
        .groupBy("tech", "run_day", "site")
        .agg(F.sum("size").alias("size"), F.sum("failing").alias("failing"))
    )
    group_keys = ["tech", "region", "run_day"]
    return (
        with_region(site_counts, settings)
        .rollup(*group_keys)
        .agg(
            (len(group_keys) - bit_count(grouping_id())).alias("level"),
            F.sum("size").alias("readings"),
            F.sum("failing").alias("failing_readings"),
            count_distinct(when(col("failing") > 0, col("site"))).alias(
                "failing_sites"
            ),
        )
        .select("level", *group_keys, "readings", "failing_readings", "failing_sites")
        .withColumn("pass_share", expr("(readings - failing_readings) / readings"))
    )


def trusted_kpis(
    kpi: DataFrame, lookups: Lookups, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate daily regional traffic, throughput and availability from trusted readings.

    Trusted readings are in scope, not flagged by any sync cell, consistent and within physical
    limits. They are deduplicated by site, technology and time, keeping the latest delivery.
    Throughput is weighted by payload.
    """
    passing = check_readings(kpi, settings).filter(
        ~fails() & col("kpi_time").isNotNull()
    )
    valid_readings = (
        with_columns_once(
            passing,
            {measure: non_negative_or_null(col(measure)) for measure in MEASURES},
        )
        .dropna(subset=list(MEASURES))
        .filter(col("availability") <= FULL_AVAILABILITY)
    )
    site_counts = with_site_id(kpi.groupBy("site").count(), settings).filter(
        "site_id IS NOT NULL"
    )
    total_rows, hot_ids = find_hot_keys(site_counts, "site_id", ROUTED_ROWS_PER_TASK)
    num_partitions = 1 + total_rows // ROUTED_ROWS_PER_TASK
    latest_readings = _latest_trusted(
        valid_readings, lookups, hot_ids, num_partitions, settings
    )
    return (
        with_region(latest_readings, settings)
        .groupBy(to_date("kpi_time").alias("kpi_day"), "region", "tech")
        .agg(
            count("*").alias("readings"),
            F.sum("payload").alias("payload_kb"),
            expr("try_divide(sum(throughput * payload), sum(payload))").alias(
                "throughput_kbps"
            ),
            avg("availability").alias("availability_pct"),
        )
    )


def _latest_trusted(
    readings: DataFrame,
    lookups: Lookups,
    hot_ids: list[str],
    num_partitions: int,
    settings: Settings,
) -> DataFrame:
    """Return the latest reading that passes the lookup filters per site, technology and time.

    Each reading must be joined to its run's lookups and deduplicated against other readings with
    the same timestamp. If its run day matches its event date, one shuffle by day and site id serves
    both steps. All other readings, and those of hot (skewed) sites, are joined to the lookups first
    and then repartitioned by ``kpi_day`` and ``place`` for deduplication.
    """
    dedup_keys = ["site", "tech", "kpi_time"]
    partition_keys = ["kpi_day", "place"]
    columns = [*dedup_keys, *MEASURES, *ARRIVAL_ORDER]
    readings = readings.select(*SITE_DAY_KEYS, *columns)
    is_hot = any_of(col("site").contains(site_id) for site_id in hot_ids)
    is_fast_path = holds((col("run_day") == to_date("kpi_time")) & ~is_hot)

    def filter_trusted(df: DataFrame) -> DataFrame:
        return filter_in_scope(df, lookups, settings).filter(
            ~mask_covers("flagged_hours")
        )

    # Names without a site id never match a lookup, and would all land in one partition per day.
    has_site_id = col("site").rlike(settings.site_id_pattern)
    # Add kpi_day after the shuffle: a join directly above one would reset its partition count.
    partitioned = (
        readings.filter(is_fast_path & has_site_id)
        .repartition(num_partitions, *SITE_DAY_KEYS)
        .withColumn("kpi_day", col("run_day"))
    )
    colocated = filter_trusted(partitioned).selectExpr(
        *columns, "kpi_day", "site_id AS place"
    )

    # The lookups treat all readings with the same run and key alike, so deduplicate before joining.
    latest = get_latest_rows(
        readings.filter(~is_fast_path), ["run_day", *dedup_keys], ARRIVAL_ORDER
    )
    # Hot sites have no fast-path readings, so their partition key can be salted with the timestamp.
    salted_key = when(is_hot, concat_ws(" ", "site", "kpi_time")).otherwise(
        col("site_id")
    )
    reshuffled = (
        filter_trusted(latest)
        .select(
            *columns, to_date("kpi_time").alias("kpi_day"), salted_key.alias("place")
        )
        .repartition(num_partitions, *partition_keys)
    )
    return get_latest_rows(
        stack_tables([reshuffled, colocated]),
        [*dedup_keys, *partition_keys],
        ARRIVAL_ORDER,
    )
