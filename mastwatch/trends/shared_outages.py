"""Sites with repeated simultaneous blackouts, which suggest shared power or transmission.

Two sites in a region are linked if they share two blackouts with the same first and last hour. Two
region-wide power cuts would produce a complete graph, so pairwise links are never materialized:
groups are the connected components of star graphs, and links are counted in bitmaps, 64 sites per
word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    sort_array,
    struct,
)

from mastwatch.algorithms.components import connected_components
from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.algorithms.ranking import add_row_number
from mastwatch.algorithms.runs import consecutive_runs
from mastwatch.config import DEFAULTS, Settings
from mastwatch.functions.compose import all_of
from mastwatch.functions.times import hour_number, is_on_the_hour
from mastwatch.operators.readings import clean_rows, with_region
from mastwatch.operators.rules import with_failure_flags
from mastwatch.workspace import checkpoint

BLOCK_WORDS = 32

_BLACKOUT_KEYS = ["region", "first", "last"]
_HISTORY_KEYS = ["region", "history"]
_PAIR_KEYS = ["region", "one", "other"]


def find_blackouts(
    kpi: DataFrame, min_hours: int = 2, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each site's intervals, from hour ``first`` to ``last``, with every technology down."""
    all_techs_down = all_of(col(f"dead_{tech}g") for tech in settings.techs)
    down_hours = (
        with_failure_flags(
            clean_rows(kpi, settings).filter(is_on_the_hour("kpi_time")), settings
        )
        .groupBy("site", "kpi_time")
        .agg(bool_and(all_techs_down).alias("dark"))
        .filter("dark")
        .withColumn("hour", hour_number("kpi_time"))
    )
    runs = consecutive_runs(down_hours, ["site"], "hour").filter(
        f"last - first + 1 >= {min_hours}"
    )
    return with_region(runs, settings).select("site", *_BLACKOUT_KEYS)


def group_sites(blackouts: DataFrame) -> DataFrame:
    """Return each linked site's group (its smallest site name), group size and direct link count.

    Sites with the same blackout history have the same links, so one ``delegate`` represents them.
    """
    histories = checkpoint(_shared_histories(checkpoint(blackouts)))
    delegates = histories.groupBy(*_HISTORY_KEYS).agg(
        F.min("site").alias("delegate"), count("*").alias("sites")
    )
    delegates = checkpoint(delegates)
    pairs = _blackout_pairs(delegates)

    star_centres = pairs.groupBy(*_PAIR_KEYS).agg(F.min("delegate").alias("centre"))
    edges = join_hot_keys(pairs, star_centres, _PAIR_KEYS).select("delegate", "centre")
    components = checkpoint(
        delegates.join(
            _count_links(delegates, histories).filter("link_count > 0"), "delegate"
        )
        .join(
            connected_components(edges).withColumnRenamed("node", "delegate"),
            "delegate",
            "left",
        )
        .withColumn("group_site", coalesce("root", "delegate"))
    )
    sizes = components.groupBy("group_site").agg(F.sum("sites").alias("group_size"))
    sites = join_hot_keys(
        histories, join_hot_keys(components, sizes, ["group_site"]), _HISTORY_KEYS
    )
    return sites.select("site", "group_site", "group_size", "link_count")


def _shared_histories(blackouts: DataFrame) -> DataFrame:
    """Collect each site's shared blackout ids into ``history``, keeping sites with two or more.

    The array length is bounded by the date range of the data.
    """
    shared_blackouts = blackouts.groupBy(*_BLACKOUT_KEYS).count().filter("count > 1")
    blackout_id = expr("shiftleft(first, 32) + last - first")
    return (
        join_hot_keys(blackouts, shared_blackouts, _BLACKOUT_KEYS)
        .groupBy("site", "region")
        .agg(sort_array(collect_list(blackout_id)).alias("history"))
        .filter("size(history) > 1")
    )


def _blackout_pairs(delegates: DataFrame) -> DataFrame:
    """Return every pair of blackouts in each history, with ``one`` ordered before ``other``."""
    exploded = delegates.selectExpr("*", "posexplode(history) AS (place, other)")
    pairs = exploded.selectExpr("*", "explode(slice(history, 1, place)) AS one")
    return pairs.select("delegate", *_PAIR_KEYS)


def _member_bitmaps(histories: DataFrame) -> DataFrame:
    """Encode the sites of each ``blackout`` as bitmap ``bits``, one row per non-empty ``block``."""
    members = add_row_number(
        histories, ["region"], ["history", "site"], "number"
    ).selectExpr(
        "region",
        "explode(history) AS blackout",
        "number div 64 AS word",
        "shiftleft(1L, number % 64) AS bit",
    )
    words = members.groupBy("region", "blackout", "word").agg(
        bit_or("bit").alias("bits")
    )
    word_entry = struct(col("word") % BLOCK_WORDS, "bits")
    blocks = words.groupBy(
        "region", "blackout", expr(f"word div {BLOCK_WORDS} AS block")
    )
    dense_expr = (
        f"transform(sequence(0L, {BLOCK_WORDS - 1}L), n -> coalesce(bits[n], 0L))"
    )
    sparse_blocks = blocks.agg(map_from_entries(collect_list(word_entry)).alias("bits"))
    return sparse_blocks.withColumn("bits", expr(dense_expr))


def _count_links(delegates: DataFrame, histories: DataFrame) -> DataFrame:
    """Count each delegate's direct links: other sites that share at least two of its blackouts."""

    def add_word_links(acc: Column, word_index: Column) -> Column:
        def merge(seen: Column, bits: Column) -> Column:
            overlap = seen[0].bitwiseAND(bits[word_index])
            return array(
                seen[0].bitwiseOR(bits[word_index]), seen[1].bitwiseOR(overlap)
            )

        return acc + bit_count(aggregate("bitmaps", expr("array(0L, 0L)"), merge)[1])

    blackouts = delegates.select(
        "delegate", "region", explode("history").alias("blackout")
    )
    block_link_count = aggregate(lit(list(range(BLOCK_WORDS))), lit(0), add_word_links)
    return (
        join_hot_keys(blackouts, _member_bitmaps(histories), ["region", "blackout"])
        .groupBy("delegate", "block")
        .agg(collect_list("bits").alias("bitmaps"))
        .filter("size(bitmaps) > 1")
        .groupBy("delegate")
        .agg((F.sum(block_link_count) - 1).alias("link_count"))
    )
