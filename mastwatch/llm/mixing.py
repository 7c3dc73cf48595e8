"""Block-level sampling of sources to target weights, using only built-in SQL functions.

1. Concatenate each source's documents and split them into blocks of a fixed number of words.
2. For each output shard, sample how many of its slots go to each source.
3. Map each source's draws to its blocks with a different pseudorandom permutation per epoch.
4. Join slots to blocks by index.

Only sizes and indexes are shuffled until the text is needed. All randomness comes from hashes of
the data and the seed, so results are deterministic regardless of input partitioning.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.algorithms.joins import join_hot_keys
from mastwatch.llm.documents import (
    SPACE,
    WORD,
    integer_divide,
    to_keyed_rows,
    let,
    from_keyed_rows,
    split_words,
)
from mastwatch.llm.runtime import keep, add_running_total, sum_preceding
from mastwatch.validation import require_columns

_TICKETS_PER_ROW = 256


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. The join key ``origin`` wraps the source in a struct to make joins null-safe.

    ``sources`` holds each origin's ``source_size`` and ``target``. ``documents`` holds each input
    row's ``size`` and ``position`` within its source. ``spans`` maps word ranges (``start``,
    ``length``) of each document to an output ``shard``, ``slot`` and ``offset``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = add_running_total(sources, [asc_nulls_last("source")], lit(1), "rank")
    cycle_index = (col("rank") % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``text``, ``source``) using per-source weights.

    The budget, ``total_share`` of all words, is allocated in proportion to ``weights``
    (``source``, ``weight``). Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the others by weight. Each source contributes exactly its target, rounded to
    whole words.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    multiple weights for one source are summed. Null and empty texts have no words and are never
    sampled; long texts span multiple blocks. Rows with null ids and duplicate rows count as
    separate documents, and ties on id are broken by a hash of the text. Empty input yields an
    empty mixture. Other columns are ignored, regardless of name.
    """
    require_columns(docs, ["source"], "documents")
    size = F.size(split_words(col("text"))).cast("long").alias("size")
    doc_sizes = keep(
        to_keyed_rows(docs).select("doc", _source_join_key("row.source"), size),
        "document-sizes",
    )
    source_weights = weights.groupBy(_source_join_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = keep(source_sizes.join(source_weights, "origin", "left"), "source-sizes")
    sources = _with_targets(sources, total_share, max_epochs)
    documents = keep(_with_shuffled_positions(doc_sizes, seed), "document-positions")
    draws = _sample_sources(_with_quotas(sources, block_words), shard_blocks, seed)
    sampled_blocks = keep(_assign_blocks(draws, block_words, seed), "chosen-blocks")
    return Mixture(
        sources, documents, _join_blocks(documents, sampled_blocks, block_words)
    )


def _source_join_key(source_col: str) -> Column:
    return struct(col(source_col).cast("string").alias("source")).alias("origin")


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The level (words per unit of weight) rises until uncapped sources cover the remaining budget.
    """
    weight = col("weight")
    cap = col("source_size") * max_epochs
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_words, uncapped_weight = (
            sources.filter(weight > 0)
            .agg(F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight)))
            .first()
        )
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = when(weight > 0, least(weight * level, cap)).otherwise(0.0)
            return sources.select("origin", "source_size", target.alias("target"))
        level = next_level


def _with_shuffled_positions(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``position``, each document's word offset within its source in pseudorandom order.

    Each source is bucketed by the leading bits of the sort hash, so that no window partition in
    either running sum holds more than roughly the square root of the row count.
    """
    bucket_bits = max(1, doc_sizes.count().bit_length() // 2)
    hashed = doc_sizes.withColumn("lot", xxhash64("doc", lit(seed)))
    deduplicated = hashed.groupBy(*hashed.columns).agg(count("*").alias("copies"))
    bucketed = deduplicated.withColumn("bucket", shiftright("lot", 64 - bucket_bits))
    num_words = col("size") * col("copies")
    bucket_sizes = bucketed.groupBy("origin", "bucket").agg(
        F.sum(num_words).alias("words")
    )
    bucket_offset = sum_preceding(
        "words", Window.partitionBy("origin").orderBy("bucket")
    )
    local_offset = sum_preceding(
        num_words, Window.partitionBy("origin", "bucket").orderBy("lot", "doc")
    )
    with_offsets = bucketed.withColumn("within", local_offset).join(
        bucket_sizes.withColumn("before", bucket_offset), ["origin", "bucket"]
    )
    position = col("before") + col("within") + col("copy") * col("size")
    exploded = _explode_range(with_offsets, "copies", "copy")
    return exploded.select("doc", "origin", "size", position.alias("position"))


def _explode_range(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a 0-based index, repartitioning to avoid skew."""
    zero = lit(0).cast("long")
    last = col(count_col) - 1
    chunks = df.withColumn(
        index_col, explode(sequence(zero, last, zero + _TICKETS_PER_ROW))
    )
    indices = sequence(index_col, least(col(index_col) + (_TICKETS_PER_ROW - 1), last))
    return chunks.repartition(*chunks.columns).withColumn(index_col, explode(indices))


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Compute each source's word ``quota``, ``blocks`` per epoch and number of ``draws``."""
    size = col("source_size")
    quota = F.round("target").cast("long")

    def count_blocks(num_words: Column) -> Column:
        return integer_divide(num_words + (block_words - 1), block_words)

    draws = integer_divide(quota, size) * count_blocks(size) + count_blocks(
        quota % size
    )
    return sources.filter(quota > 0).select(
        "origin",
        size,
        quota.alias("quota"),
        count_blocks(size).alias("blocks"),
        draws.alias("draws"),
    )


def _sample_sources(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Assign a source to each (``shard``, ``slot``) and add a per-source ``draw`` index.

    Per-shard counts are multinomial, conditioned on every source meeting its quota exactly: each
    source is exploded to one row per draw, and the rows are randomly permuted across the slots.
    Independent draws would miss small targets by a wide margin and exceed the epoch cap.
    """
    quotas = add_running_total(quotas, ["origin"], col("draws"), "first_ticket")
    num_slots = quotas.agg(F.sum("draws")).first()[0] or 1
    draws = _explode_range(quotas, "draws", "ticket")
    global_slot = permute(
        col("first_ticket") + col("ticket"), lit(num_slots), lit(seed)
    )
    shard_slots = (
        draws.withColumn("place", global_slot)
        .withColumn("shard", integer_divide(col("place"), shard_blocks))
        .groupBy("origin", "source_size", "quota", "blocks", "first_ticket", "shard")
        .agg(sort_array(collect_list(col("place") % shard_blocks)).alias("slots"))
    )
    # Use a global running total; a per-source window would process a large source in one task.
    return (
        add_running_total(shard_slots, ["origin", "shard"], F.size("slots"), "earlier")
        .select("*", posexplode("slots").alias("turn", "slot"))
        .withColumn("draw", col("earlier") - col("first_ticket") + col("turn"))
    )


def _assign_blocks(draws: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a ``block`` and the number of ``words`` to take from it.

    A source's partial block comes last in each epoch. Its final draw is truncated to fit its quota.
    """
    size = col("source_size")
    epoch = integer_divide(col("draw"), col("blocks"))
    draw_in_epoch = col("draw") % col("blocks")
    full_blocks = integer_divide(size, block_words)
    permuted_block = permute(
        draw_in_epoch, full_blocks, xxhash64("origin", epoch, lit(seed))
    )
    remaining_words = (
        least(size, col("quota") - epoch * size) - draw_in_epoch * block_words
    )
    return draws.select(
        "origin",
        "shard",
        "slot",
        epoch.alias("epoch"),
        when(draw_in_epoch < full_blocks, permuted_block)
        .otherwise(draw_in_epoch)
        .alias("block"),
        least(remaining_words, lit(block_words)).alias("words"),
    )


def permute(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed pseudorandom permutation of ``0 .. size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (CRYPTO 2012), which needs no lookup
    table and works for any size. Each round pairs up the indexes, and a hash bit decides whether
    each pair is swapped.
    """

    def swap_or_not(params: Column) -> Column:
        def apply_round(current: Column, round_num: Column) -> Column:
            pivot = shiftright(xxhash64(params["key"], round_num), 1)
            partner = pmod(pivot - current, params["size"])
            swap_hash = xxhash64(params["key"], round_num, greatest(current, partner))
            return when(swap_hash < 0, partner).otherwise(current)

        num_rounds = 8 + 2 * F.length(F.bin(params["size"]))
        return aggregate(sequence(lit(1), num_rounds), index.cast("long"), apply_round)

    return let(struct(key.alias("key"), size.cast("long").alias("size")), swap_or_not)


def _join_blocks(
    documents: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    """Join documents to the sampled blocks they overlap, returning one span per overlap.

    The sort-merge hint prevents a broadcast: both sides look small to the planner but grow with
    the corpus.
    """
    position = col("position")
    block_start = col("block") * block_words
    end = position + col("size")
    block_ids = sequence(
        integer_divide(position, block_words), integer_divide(end - 1, block_words)
    )
    doc_blocks = documents.filter("size > 0").withColumn("block", explode(block_ids))
    span_start = greatest(position, block_start)
    span_end = least(end, block_start + col("words"))
    return (
        doc_blocks.join(sampled_blocks.hint("merge"), ["origin", "block"])
        .filter(span_start < span_end)
        .select(
            *documents.columns,
            "epoch",
            "shard",
            "slot",
            (span_start - block_start).alias("offset"),
            (span_start - position).alias("start"),
            (span_end - span_start).alias("length"),
        )
    )


def count_sampled_words(mixture: Mixture) -> DataFrame:
    """Return each input row's ``size``, source size and target, and words sampled (``taken``)."""
    join_keys = ["origin", "position", "size"]
    sampled_words = mixture.spans.groupBy(*join_keys).agg(
        F.sum("length").alias("taken")
    )
    doc_counts = join_hot_keys(
        mixture.documents, sampled_words, join_keys, "left"
    ).fillna({"taken": 0})
    return join_hot_keys(doc_counts, mixture.sources, ["origin"]).select(
        "doc.doc_id", "size", "source_size", "target", "taken", "origin.source"
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixture with the columns of ``docs``, one row per sampled document per epoch.

    A partially sampled document contains only its sampled passages. Other columns pass through;
    for duplicates on id, text and source, their values come from an arbitrary duplicate.
    """
    is_complete = aggregate(
        "spans.length", lit(0).cast("long"), lambda acc, x: acc + x
    ) == col("size")
    text = when(is_complete, col("row.text")).otherwise(
        array_join(_extract_passages(), "")
    )
    return from_keyed_rows(_with_spans(docs, mixture).select("row", text.alias("text")))


def build_mixed_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build one row per block, with ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``."""
    passages = _with_spans(docs, mixture).select(
        "doc",
        "origin",
        inline(arrays_zip("spans", _extract_passages().alias("passage"))),
    )
    ordered = sort_array(collect_list(struct("spans.offset", "doc.doc_id", "passage")))
    return passages.groupBy("spans.shard", "spans.slot", "origin.source").agg(
        ordered["doc_id"].alias("doc_ids"),
        array_join(ordered["passage"], "\n").alias("text"),
    )


def _with_spans(docs: DataFrame, mixture: Mixture) -> DataFrame:
    span = struct("start", "length", "shard", "slot", "offset")
    doc_spans = mixture.spans.groupBy(*mixture.documents.columns, "epoch").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    join_keys = ["doc", "origin"]
    unique_docs = (
        to_keyed_rows(docs)
        .select("doc", _source_join_key("row.source"), "row")
        .dropDuplicates(join_keys)
    )
    return doc_spans.join(unique_docs, join_keys)


def _extract_passages() -> Column:
    """Extract the text of each span in ``spans``, preserving the original whitespace."""

    def slice_spans(words: Column) -> Column:
        def extract_passage(span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = span["length"].cast("int")
            return array_join(F.slice(words, start, length), "")

        return transform("spans", extract_passage)

    return let(
        regexp_extract_all("row.text", lit(f"{SPACE}*{WORD}{SPACE}*"), 0), slice_spans
    )
