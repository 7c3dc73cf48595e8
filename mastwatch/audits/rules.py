"""Audits of rule coverage, threshold sensitivity and co-occurring failures."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bit_or,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    product,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from mastwatch.config import DEFAULTS, MEASURES, RULES, Settings
from mastwatch.functions.compose import create_value_grid, sum_with_zero_fill
from mastwatch.operators.readings import ROW_COLUMNS, with_site_id
from mastwatch.operators.rules import (
    check_readings,
    failed_rule_list,
    find_failures,
    rule_conditions,
    screen_readings,
)
from mastwatch.operators.scope import count_accepted_failures, filter_accepted
from mastwatch.workspace import checkpoint

IDLE_LIMITS_KBPS = (0.0, 8.0, 40.96, 128.0, 1024.0)

_RULES_WITH_IDLE_LIMIT = ("payload", "availability", "all_kpis")


def build_state_matrix(kpi_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count readings by technology and combination of measure states, listing the failed rules."""

    def classify_measure(measure: str) -> Column:
        value = col(measure)
        state = when(value <= 0, "not_positive")
        if measure == "throughput":
            state = state.when(value <= settings.idle_kbps, "dead_band")
        state = state.when(value > 0, "positive")
        return state.when(col(f"{measure}_missing"), "missing").otherwise("junk")

    state_columns = {
        f"{measure}_state": classify_measure(measure) for measure in MEASURES
    }
    return (
        check_readings(kpi_df, settings)
        .withColumns(state_columns)
        .groupBy("tech", *state_columns, *(f"fails_{rule}" for rule in RULES))
        .agg(count("*").alias("readings"))
        .select("tech", *state_columns, "readings", failed_rule_list().alias("rules"))
    )


def compute_idle_limit_sensitivity(
    kpi_df: DataFrame,
    register: DataFrame,
    limits: Sequence[float] = IDLE_LIMITS_KBPS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count accepted failures per candidate ``idle_kbps``, with the delta from the current setting.

    All candidates are evaluated in a single scan.
    """
    failure_conditions = {}
    for index, limit in enumerate((settings.idle_kbps, *limits)):
        by_rule = rule_conditions(replace(settings, idle_kbps=limit))
        failure_conditions |= {
            f"{rule}_{index}": by_rule[rule] for rule in _RULES_WITH_IDLE_LIMIT
        }

    site_counts_df = (
        screen_readings(kpi_df, settings)
        .filter(
            "payload_missing OR payload <= 0 OR availability_missing OR availability <= 0"
        )
        .groupBy("run_day", "site", "tech")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            )
        )
    )
    accepted_df = filter_accepted(
        with_site_id(site_counts_df, settings), register, settings
    )
    techs_df = create_value_grid(kpi_df.sparkSession, tech=settings.techs)
    totals_df = sum_with_zero_fill(accepted_df, techs_df, list(failure_conditions))
    stack_rows = [
        f"{index}, '{rule}', double('{limit}'), {rule}_{index}, {rule}_{index} - {rule}_0"
        for index, limit in enumerate(limits, start=1)
        for rule in _RULES_WITH_IDLE_LIMIT
    ]
    stack_expr = expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})")
    columns = ["rule", "limit_kbps", "failures", "change"]
    unpivoted_df = totals_df.select("tech", stack_expr.alias("setting", *columns))
    return unpivoted_df.select("setting", "tech", *columns)


def find_frequent_failure_sets(
    kpi_df: DataFrame,
    register: DataFrame,
    min_percent: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find ``tech:rule`` itemsets that occur on at least ``min_percent`` of failing site-days.

    There are few distinct items, so each site-day is encoded as a bitmask and aggregated to one
    count per mask before subsets are enumerated. ``lift`` is the ratio of observed support to the
    support expected if the items were independent.
    """
    items = sorted(f"{tech}:{rule}" for tech in settings.techs for rule in RULES)
    bit_index = (
        array_position(lit(items), concat_ws(":", "tech", "rule")).cast("int") - 1
    )
    mask_counts_df = checkpoint(
        count_accepted_failures(kpi_df, register, settings)
        .groupBy("run_day", "site")
        .agg(bit_or(call_function("shiftleft", lit(1), bit_index)).alias("mask"))
        .groupBy("mask")
        .agg(count("*").alias("site_days"))
    )

    bit_indexes_sql = f"sequence(0, {len(items) - 1})"
    set_bits_sql = f"filter({bit_indexes_sql}, p -> getbit(mask, p) = 1)"
    item_counts_df = (
        mask_counts_df.withColumn("place", explode(expr(bit_indexes_sql)))
        .groupBy("place")
        .agg(
            expr("sum(site_days * getbit(mask, place))").alias("item_days"),
            F.sum("site_days").alias("all_days"),
        )
    )
    extend_subsets_sql = (
        "(sets, p) -> sets || transform(sets, s -> s | shiftleft(1, p))"
    )
    subsets_sql = f"aggregate({set_bits_sql}, array(0), {extend_subsets_sql})"
    support = col("site_days") / col("all_days")
    return (
        mask_counts_df.select(explode(expr(subsets_sql)).alias("mask"), "site_days")
        .groupBy("mask")
        .agg(F.sum("site_days").alias("site_days"))
        .withColumn("place", explode(expr(set_bits_sql)))
        .join(item_counts_df, "place")
        .filter(100 * col("site_days") >= min_percent * col("all_days"))
        .groupBy("mask", "site_days", "all_days")
        .agg(
            sort_array(collect_list(get(lit(items), "place"))).alias("items"),
            product(col("item_days") / col("all_days")).alias("by_chance"),
        )
        .select(
            array_join("items", ",").alias("pattern"),
            F.size("items").alias("item_count"),
            "site_days",
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )


def sample_failures(
    kpi_df: DataFrame,
    register: DataFrame,
    size: int = 25,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sample accepted failures uniformly within each run day, technology and rule.

    Rows with the smallest seeded hashes are selected, so the sample is independent of input order
    and each task shuffles only its local top-k rows. ``weight`` is the number of failures that
    each sampled row represents.
    """
    group_keys = ["tech", "rule", "run_day"]
    accepted_df = filter_accepted(find_failures(kpi_df, settings), register, settings)
    candidates_df = checkpoint(
        accepted_df.select("tech", "rule", *ROW_COLUMNS).distinct()
    )
    group_sizes_df = candidates_df.groupBy(*group_keys).agg(
        count("*").alias("group_size")
    )
    sample_hash = xxhash64(lit(seed), "tech", "rule", "file_id", "line_no")
    sample_window = Window.partitionBy(*group_keys).orderBy(
        sample_hash, "file_id", "line_no"
    )
    return (
        candidates_df.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(group_sizes_df, group_keys)
        .withColumn("weight", col("group_size") / least("group_size", lit(size)))
        .drop("draw")
    )
