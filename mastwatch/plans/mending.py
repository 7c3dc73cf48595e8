"""Impute missing payload and throughput from raw vendor counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lit,
    median,
    nvl,
    rank,
    row_number,
    to_date,
    when,
)

from mastwatch.algorithms.hot_keys import SkewRoute
from mastwatch.config import COMMON_COUNTERS, DEFAULTS, MEASURES, Settings
from mastwatch.functions.compose import any_of, stack_tables, with_columns_once
from mastwatch.functions.identifiers import site_id_of
from mastwatch.functions.times import is_on_the_hour
from mastwatch.operators.counters import (
    SITE_HOUR_KEYS,
    VendorTables,
    union_counter_tables,
    with_node_site,
)
from mastwatch.operators.readings import require_kpi_columns, with_site_id
from mastwatch.operators.site_hours import SERIES, site_routes, to_site_hours
from mastwatch.sources.store import TableStore, repartition_for_write

IMPUTED_SITE_HOURS = "mended_site_hours"

_IMPUTABLE_MEASURES = ("throughput", "payload")
_TECH_HOUR_KEYS = ("kpi_time", "site_id", "tech")


def counter_evidence(
    counters: VendorTables,
    settings: Settings = DEFAULTS,
    route: SkewRoute | None = None,
) -> DataFrame:
    """Derive payload and throughput from counters for each technology, site id and hour.

    Values stay in vendor units. Duplicate rows are dropped, and if several vendors report the same
    node and hour, only the first by name is used. ``route`` filters and partitions by site id.
    """
    has_traffic = (col("volume_kbit") > 0) & (col("active_ms") > 0)
    df = union_counter_tables(counters)
    if route and not route.direct:
        # Cheaper than extracting every node's site id, and it lets the scan skip whole row groups.
        df = df.filter(
            any_of(col("node").contains(hot_key) for hot_key in route.hot if hot_key)
        )
    valid_df = df.filter(has_traffic & is_on_the_hour("kpi_time"))
    df = with_node_site(valid_df, settings).filter("site_id IS NOT NULL")
    if route:
        df = route.send(df)
    volume_sum, active_ms_sum = (
        F.sum(col(name).cast("double")) for name in COMMON_COUNTERS
    )
    if not (route and route.direct):
        # Rows per node are unbounded here, so pre-aggregate before applying window functions.
        by_vendor = df.distinct().groupBy(*_TECH_HOUR_KEYS, "node", "vendor")
        df = by_vendor.agg(
            volume_sum.alias("volume_kbit"), active_ms_sum.alias("active_ms")
        )

    # These windows share one sort, whereas each aggregation would need two hash tables per task.
    node_window = Window.partitionBy(*_TECH_HOUR_KEYS).orderBy("node")
    full_window = node_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = _deduplicate_counter_rows(df).select(
        "tech",
        *SITE_HOUR_KEYS,
        volume_sum.over(full_window).alias("payload_evidence"),
        (volume_sum.over(full_window) / active_ms_sum.over(full_window)).alias(
            "throughput_evidence"
        ),
        row_number().over(node_window).alias("turn"),
    )
    return totals.filter("turn = 1").drop("turn")


def _deduplicate_counter_rows(df: DataFrame) -> DataFrame:
    """Keep the distinct rows of the first vendor by name for each node and hour."""
    keys = [*_TECH_HOUR_KEYS, "node"]
    value_cols = [
        f"`{name.replace('`', '``')}`" for name in df.drop(*keys, "vendor").columns
    ]
    window = Window.partitionBy(*keys).orderBy("vendor", *value_cols)
    is_first_vendor = col("vendor") == first("vendor").over(window)
    is_first_occurrence = row_number().over(window) == rank().over(window)
    return df.withColumn("_counted", is_first_vendor & is_first_occurrence).filter(
        "_counted"
    )


def impute_site_hours(
    kpi: DataFrame, counters: VendorTables, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return site-hours with null or zero payload and throughput imputed from scaled counters.

    Counter units may be wrong, so each series has its own scale factor: the median ratio of
    reported to counter-derived values over its valid hours. ``<measure>_source`` records provenance:
    ``reported``, ``counters``, or ``absent``. Series size is bounded by the hours it spans.

    All steps operate within a site id, so KPI and counter rows of non-skewed sites are shuffled
    only once. Detecting the hot keys requires an extra count.
    """
    routes = site_routes(_row_counts(kpi, counters, settings), "site_id")
    kpi_with_site_id = with_columns_once(
        kpi, {"site_id": site_id_of("site", settings.site_id_pattern)}
    )
    imputed_dfs = []
    for route in routes:
        site_hours = to_site_hours(kpi_with_site_id, MEASURES, settings, route=route)
        imputed_dfs.append(
            _impute_measures(
                _with_evidence(site_hours, counter_evidence(counters, settings, route))
            )
        )
    return stack_tables(imputed_dfs)


def _row_counts(
    kpi: DataFrame, counters: VendorTables, settings: Settings
) -> DataFrame:
    """Return the row ``count`` and ``site_id`` for each site name and each node with a site id."""
    site_counts = with_site_id(
        require_kpi_columns(kpi, settings).groupBy("site").count(), settings
    )
    node_counts = with_node_site(
        union_counter_tables(counters).groupBy("node").count(), settings
    )
    return stack_tables([site_counts, node_counts.filter("site_id IS NOT NULL")])


def _with_evidence(site_hours: DataFrame, counter_measures: DataFrame) -> DataFrame:
    """Left join counter-derived measures using a window, to avoid shuffling both sides by all keys."""
    hour_window = Window.partitionBy(*_TECH_HOUR_KEYS)
    evidence_cols = [f"{measure}_evidence" for measure in _IMPUTABLE_MEASURES]
    return (
        stack_tables([site_hours, counter_measures])
        .withColumns({name: F.max(name).over(hour_window) for name in evidence_cols})
        .filter("site IS NOT NULL")
    )


def _impute_measures(df: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES, "site_id")
    estimates = {}
    for measure in _IMPUTABLE_MEASURES:
        value = col(measure)
        counter_value = col(f"{measure}_evidence")
        scale = median(when(value > 0, value / counter_value)).over(series_window)
        estimates[f"{measure}_estimate"] = when(
            nvl(value, lit(0)) == 0, scale * counter_value
        )
    value_cols, source_cols = [], []
    for measure in _IMPUTABLE_MEASURES:
        value = col(measure)
        estimate = col(f"{measure}_estimate")
        source = when(estimate.isNotNull(), "counters").when(value.isNull(), "absent")
        value_cols.append(coalesce(estimate, value).alias(measure))
        source_cols.append(source.otherwise("reported").alias(f"{measure}_source"))
    estimated = df.withColumns(estimates)
    return estimated.select(
        *SERIES, "kpi_time", *value_cols, "availability", *source_cols
    )


def store_imputed_site_hours(
    kpi: DataFrame,
    counters: VendorTables,
    store: TableStore,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``mended_site_hours`` partitioned by ``kpi_day``. Raw KPI rows are not modified."""
    imputed = impute_site_hours(kpi, counters, settings).withColumn(
        "kpi_day", to_date("kpi_time")
    )
    return store.publish(
        IMPUTED_SITE_HOURS, repartition_for_write(imputed, "kpi_day"), ["kpi_day"]
    )
