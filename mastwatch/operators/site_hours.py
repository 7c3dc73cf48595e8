"""Aggregate KPI rows to one value per site name, technology and full hour, merging duplicates."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, stack

from mastwatch.algorithms.hot_keys import SkewRoute, find_hot_keys
from mastwatch.config import DEFAULTS, MEASURES, Settings
from mastwatch.functions.cells import non_negative_or_null, to_number
from mastwatch.functions.times import is_on_the_hour
from mastwatch.operators.readings import technology_cells, clean_rows
from mastwatch.operators.rules import with_failure_flags

# Key columns of an hourly time series.
SERIES = ("site", "tech")

HAS_FAILURE = "has_failure"

# Target number of KPI rows per task, across all of its sites.
ROWS_PER_TASK = 200_000

# A task that runs every step of a job for its sites uses more memory per row, so it gets fewer rows.
ROUTED_ROWS_PER_TASK = ROWS_PER_TASK // 4


def to_site_hours(
    kpi: DataFrame,
    metrics: Sequence[str] = MEASURES,
    settings: Settings = DEFAULTS,
    techs: Sequence[int] | None = None,
    by_site: bool = True,
    route: SkewRoute | None = None,
) -> DataFrame:
    """Return one row per ``site``, ``tech`` and ``kpi_time`` with the requested ``metrics``.

    Each measure is the maximum finite, non-negative value among the hour's readings.
    ``has_failure`` is true if any of those readings fails a rule.

    Rows are partially aggregated before the shuffle and unpivoted by technology after it. Even a
    heavily skewed site then has no more rows than there are hours in the history. This makes it
    safe to partition the result with ``by_site``, so per-site windows need no further shuffle.

    Those windows sort their whole partition, so ``by_site`` first counts the rows in ``kpi`` and
    scales the number of partitions with the table size.

    A ``route`` from :func:`site_routes` overrides ``by_site``. The result then contains only that
    route's sites, uses its partitioning and retains its key column from ``kpi``.
    """
    technologies = settings.chosen(techs)
    rows = clean_rows(kpi, settings).filter(
        col("site").isNotNull() & is_on_the_hour("kpi_time")
    )

    numeric_cols, aggregates, stack_args = {}, [], []
    for technology in technologies:
        tech = technology.generation
        text_cols = dict(zip(MEASURES, technology_cells(technology)))
        stack_args.append(lit(tech))
        for metric in metrics:
            name = f"_{metric}_{tech}"
            stack_args.append(col(name))
            if metric == HAS_FAILURE:
                aggregates.append(bool_or(f"failing_{tech}g").alias(name))
            else:
                numeric_cols[name] = to_number(text_cols[metric])
                aggregates.append(F.max(non_negative_or_null(col(name))).alias(name))

    rows = rows.withColumns(numeric_cols)
    keys = ["site", "kpi_time"]
    if HAS_FAILURE in metrics:
        # Must follow the numeric columns, or codegen emits a method too large for the JVM to compile.
        rows = with_failure_flags(rows, settings)
    if route:
        rows = route.send(rows)
        keys = list(dict.fromkeys([*keys, route.key]))
    hourly = rows.groupBy(*keys).agg(*aggregates)
    by_tech = stack(lit(len(technologies)), *stack_args).alias("tech", *metrics)
    if by_site and not route:
        hourly = hourly.repartition(
            _task_count(kpi.sparkSession, kpi.count(), ROWS_PER_TASK), "site"
        )
    return hourly.select(*keys, by_tech)


def site_routes(counts: DataFrame, key: str) -> list[SkewRoute]:
    """Build routes that cover every site exactly once, given the row ``count`` per ``key`` value.

    Non-skewed sites gain little from partial aggregation, so their rows are shuffled directly to
    their task. Any hot sites are scanned separately and aggregated in stages.
    """
    total_rows, hot_keys = find_hot_keys(counts, key, ROUTED_ROWS_PER_TASK)
    num_tasks = _task_count(counts.sparkSession, total_rows, ROUTED_ROWS_PER_TASK)
    direct_route = SkewRoute(key, hot_keys, num_tasks)
    return [direct_route, SkewRoute(key, hot_keys)] if hot_keys else [direct_route]


def _task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Compute the task count explicitly, as AQE can coalesce window partitions but not split them."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
