"""Weighted source mixing on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated, repeated if necessary, and split into blocks with a fixed word count.
Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the ``i``-th van der Corput
point, and a source's ``n``-th slot takes its ``n``-th block. Every run of slots is therefore close to the target mix.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.llm.frames import materialize_for_join, require, word_count
from recordflow.operators.keyed import first_per_key
from recordflow.sources.workspace import materialize

# Approximate number of a source's documents or slots per window partition, regardless of the source's size.
STRETCH_ROWS = 1024


@dataclass(frozen=True)
class CorpusMix:
    """A weighted mix of ``docs``.

    Each row of ``pieces`` is a span of ``words`` words from document ``doc_id``, starting at ``first_word`` and placed
    at ``offset`` in ``slot`` during the source's ``epoch``. Slot numbers define the order but are not contiguous.
    """

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its sampled word count, ``taken``."""
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sized.join(row_usage, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return a ``document`` struct for each time an input row is sampled, with its starting ``slot`` and ``offset``.

        Documents are never truncated: one that crosses its source's target is included if at least half is sampled.
        """
        start_positions = self.pieces.filter(
            "first_word = 0 AND 2 * drawn >= size"
        ).select("content", "slot", "offset")
        keyed_docs = self.docs.select(_content_key(), F.struct("*").alias("document"))
        return (
            first_per_key(keyed_docs, ["content"], ["content"])
            .join(start_positions, "content")
            .drop("content")
        )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> CorpusMix:
    """Allocate ``budget`` times the corpus word count across the values of ``source``, in proportion to ``weight``.

    ``weight`` is evaluated on one row per source, with ``source`` and ``source_size``. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed to the other sources, or dropped if all are
    capped. Targets are met to the nearest word. The same rows and ``seed`` give the same mix under any partitioning.

    A null ``source`` is treated as its own source, and a null or negative weight as 0. Texts without words are never
    sampled, and long texts span several blocks. Rows with a null or duplicate ``doc_id`` are separate documents; if they
    have the same ID, source and text, one supplies the other columns for all. Empty input gives an empty mix.
    """
    require(
        budget >= 0 and max_epochs >= 1 and block_words >= 1,
        "The budget, epochs and block must be positive",
    )
    size = word_count(F.col("text")).alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select("doc_id", "source", _content_key(), size, row_id)
    )
    sources = materialize_for_join(
        _compute_source_targets(doc_sizes, weight, budget, max_epochs),
        F.zeroifnull(F.octet_length("source")) + 128,
    )
    source_lookup = sources.withColumnRenamed("source", "name")
    docs_with_targets = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    )
    pieces = _split_into_blocks(docs_with_targets, block_words, seed).join(
        _schedule_blocks(sources, block_words), ["source_no", "block"]
    )
    return CorpusMix(docs, docs_with_targets, pieces)


def _content_key() -> Column:
    return F.concat_ws(":", "doc_id", F.xxhash64("source"), F.xxhash64("text")).alias(
        "content"
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Return one row per source with its ``target`` word count and its ``quota``, the target rounded to an integer.

    Uses water-filling: sources reach their caps in order of size-to-weight ratio. Assuming that all preceding sources
    are capped gives a level (words per unit weight) for the rest, and the highest such level meets the budget.
    """
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    cap = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide("source_size", "weight"), "source")
    capped_words = F.zeroifnull(
        F.sum(cap).over(fill_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(fill_window)
        + F.col("weight")
    )
    level = F.try_divide(
        F.sum("source_size").over(global_window) * float(budget) - capped_words,
        remaining_weight,
    )
    levels = weighted.withColumns(
        {"level": level, "source_no": F.row_number().over(fill_window)}
    )
    targets = levels.withColumn(
        "target",
        F.least(
            cap, F.zeroifnull(F.max("level").over(global_window)) * F.col("weight")
        ),
    )
    return targets.withColumn("quota", F.round("target").cast("long")).drop(
        "weight", "level"
    )


def _split_into_blocks(
    docs_with_targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the spans that make up each ``block`` of each source, reshuffling for every epoch."""
    epochs = F.sequence(F.lit(0), div(F.col("quota") - 1, F.col("source_size")))
    n_buckets = F.ceil(F.col("source_rows") / STRETCH_ROWS)
    shuffled = (
        docs_with_targets.filter("size > 0 AND quota > 0")
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64("content", "epoch", F.lit(seed)))
        .withColumn("stretch", F.col("epoch") * n_buckets + F.pmod("draw", n_buckets))
    )
    sampled = _with_exclusive_prefix_sum(
        shuffled, ["draw", "content", "row"], F.col("size"), "start"
    ).filter("start < quota")
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + block_words)
    block_ids = F.sequence(div(start, block_words), div(end - 1, block_words))
    return sampled.withColumn("block", F.explode(block_ids)).select(
        *("source_no", "block", "row", "content", "doc_id", "source", "size", "epoch"),
        (end - start).alias("drawn"),
        (span_start - start).alias("first_word"),
        (span_end - span_start).alias("words"),
        (span_start - block_start).alias("offset"),
    )


def _schedule_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    Scaled by a power of two, the first van der Corput points are the bit-reversed slot numbers and cover every integer
    in the range once. With weights measured in blocks, each source therefore gets exactly one slot per block.
    """
    n_blocks = div(F.col("quota") + (block_words - 1), block_words)
    n_bits = (sources.agg(F.sum(n_blocks)).first()[0] or 1).bit_length()
    high = F.sum(n_blocks).over(Window.orderBy("source_no"))
    intervals = sources.filter("quota > 0").select(
        "source_no", (high - n_blocks).alias("low"), high.alias("high")
    )
    range_bins = F.sequence(
        div(F.col("low"), STRETCH_ROWS), div(F.col("high") - 1, STRETCH_ROWS)
    )
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    slots = sources.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), point.alias("point")
    )
    assigned_slots = (
        slots.withColumn("cell", div(F.col("point"), STRETCH_ROWS))
        .join(
            materialize_for_join(intervals.withColumn("cell", F.explode(range_bins))),
            "cell",
        )
        .filter("low <= point AND point < high")
        .withColumn(
            "stretch",
            F.floor(
                F.col("slot")
                / (1 << n_bits)
                * (F.col("high") - F.col("low"))
                / STRETCH_ROWS
            ),
        )
    )
    return _with_exclusive_prefix_sum(
        assigned_slots, ["slot"], F.lit(1), "block"
    ).select("source_no", "block", "slot")


def _with_exclusive_prefix_sum(
    df: DataFrame, order: list[str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of the same source, ordered by ``stretch`` and then ``order``."""
    bucket_totals = df.groupBy("source_no", "stretch").agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("stretch")
    ) - F.col("total")
    local_offset = (
        F.sum(value).over(Window.partitionBy("source_no", "stretch").orderBy(*order))
        - value
    )
    joined = df.join(
        bucket_totals.select("source_no", "stretch", bucket_offset.alias(output_col)),
        ["source_no", "stretch"],
    )
    return joined.withColumn(output_col, F.col(output_col) + local_offset)
