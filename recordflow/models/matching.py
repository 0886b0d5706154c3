"""Match confirmations with a missing or unknown trade ID to booked trades.

Implements probabilistic record linkage based on Fellegi and Sunter, "A Theory for Record Linkage" (1969). An
*agreement pattern* is a bitmask of the fields on which a confirmation and a trade agree. Confirmations with a valid ID
serve as labeled examples for estimating how often each pattern occurs in true matches and how often by chance; the
quotient is the pattern's likelihood ratio. Confirmations without a valid ID are called *orphans*.

Candidate pairs are never generated. Trades are aggregated by pattern and field values, and each confirmation looks up
one count per pattern, so every candidate is scored even when thousands of trades have the same values.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import all_of, concat_matching_names, switch
from recordflow.operators.keyed import SLICE_ROWS, find_hot_keys, join_lookup
from recordflow.operators.lookups import deduplicate_trades
from recordflow.sources.workspace import materialize

MATCH_FIELDS = ("instrument_ref", "side", "quantity", "price", "settle_date")

_FIELD_BITS = {field: 1 << index for index, field in enumerate(MATCH_FIELDS)}
_ALL_FIELDS_MASK = sum(_FIELD_BITS.values())
# Additive smoothing, so that unseen outcomes get a small nonzero probability.
_SMOOTHING = 0.5

_CONFIRMATION_KEY = ["file_id", "row_no"]

# The most selective fields, used as partition keys. The choice affects only shuffle volume, never the counts.
_HIGH_CARDINALITY_FIELDS = ("price", "instrument_ref")
# Approximate number of row slices per task, small enough for the pattern counts to fit in memory.
_TASK_SLICES = 5


def match_confirmations(
    feed: DataFrame, confirmations: DataFrame, min_confidence: float = 0.9
) -> DataFrame:
    """Return the most likely trade for each confirmation with a missing or unknown ``trade_id``.

    ``status`` is "matched" at or above ``min_confidence``, "review" below it, and "unmatched" if there is no candidate.
    ``equal_candidates`` is the number of trades tied for the best score; the lowest trade ID breaks the tie.
    """
    confirmations = materialize(
        confirmations.select(*_CONFIRMATION_KEY, "trade_id", *MATCH_FIELDS)
    )
    confirmed_ids = (
        confirmations.select("trade_id").distinct().withColumn("confirmed", F.lit(True))
    )
    trades = materialize(
        deduplicate_trades(feed, *MATCH_FIELDS)
        .join(confirmed_ids, "trade_id", "left")
        .fillna({"confirmed": False})
    )
    compared = materialize(_with_referenced_trade_pattern(confirmations, trades))

    pattern_counts = _collect_totals_by_key(
        compared.filter("own_pattern IS NOT NULL"), "own_pattern"
    )
    patterns = _select_agreement_patterns(pattern_counts)
    groups = materialize(_find_candidate_groups(compared, trades, patterns))
    odds = _likelihood_ratio(
        pattern_counts, groups, trade_count=trades.count()
    ) * _prior_probability(pattern_counts, _collect_totals_by_key(trades, "confirmed"))

    orphans = compared.filter("own_pattern IS NULL").withColumnRenamed(
        "trade_id", "stated_trade_id"
    )
    # Spark's size estimate ignores the explode by pattern, so an inner join might broadcast the orphans.
    joined = join_lookup(
        _by_pattern(orphans, patterns), groups, ["shared", "pattern"], "left"
    )
    # A confirmation matches at most two candidate groups per pattern, so the collected lists stay small.
    group = F.when(
        F.isnotnull("size"),
        F.struct(odds.alias("odds"), "pattern", "confirmed", "size", "trade_id"),
    )
    candidates = joined.groupBy(*_CONFIRMATION_KEY).agg(
        F.collect_list(group).alias("groups")
    )
    return _select_best_matches(
        orphans.join(candidates, _CONFIRMATION_KEY, "left"), min_confidence
    )


def _pattern_excludes_field(pattern: Column, field: str) -> Column:
    return pattern.bitwiseAND(_FIELD_BITS[field]) == 0


def _collect_totals_by_key(
    rows: DataFrame, key: str, weight: str | None = None
) -> Counter:
    """Collect the row count, or the sum of ``weight``, for each value of a low-cardinality ``key``."""
    total = F.sum(weight) if weight else F.count("*")
    return Counter(dict(rows.groupBy(key).agg(total).collect()))


def _with_referenced_trade_pattern(
    confirmations: DataFrame, trades: DataFrame
) -> DataFrame:
    """Add the agreement pattern between each confirmation and the trade it references, or null if there is none."""
    booked = trades.filter("confirmed").select(
        "trade_id", F.struct(*MATCH_FIELDS).alias("booked")
    )
    agreement = sum(
        F.when(F.col(field) == F.col("booked")[field], bit).otherwise(0)
        for field, bit in _FIELD_BITS.items()
    )
    joined = confirmations.join(booked, "trade_id", "left")
    return joined.withColumn(
        "own_pattern", F.when(F.isnotnull("booked"), agreement)
    ).drop("booked")


def _select_agreement_patterns(pattern_counts: Counter) -> list[int]:
    """Return the patterns seen in true matches, plus agreement on all fields or all but one (at most 31 in total)."""
    return sorted(
        {
            _ALL_FIELDS_MASK,
            *(_ALL_FIELDS_MASK - bit for bit in _FIELD_BITS.values()),
            *pattern_counts,
        }
        - {0}
    )


def _find_candidate_groups(
    confirmations: DataFrame, trades: DataFrame, patterns: Sequence[int]
) -> DataFrame:
    """Return the ``size`` and lowest ID of each group of trades that matches a confirmation on a pattern.

    Confirmed and unconfirmed trades are grouped separately. ``met`` counts the pairs between a group's trades and
    confirmations with a valid ID. Groups that match no orphan are needed only for that count, so they are merged under
    a null ``shared`` key.
    """
    confirmation_fields = confirmations.select(
        *MATCH_FIELDS, F.isnull("own_pattern").alias("orphan")
    )
    aggregates = reduce(
        DataFrame.union,
        _iter_pattern_aggregates(
            trades.unionByName(confirmation_fields, allowMissingColumns=True), patterns
        ),
    )
    join_key = F.when(F.col("orphans") > 0, F.col("shared")).alias("shared")
    candidates = aggregates.filter("examples + orphans > 0").select(
        join_key, "pattern", "examples", F.inline("groups")
    )
    grouped = candidates.filter("size > 0").groupBy("shared", "pattern", "confirmed")
    pair_count = F.sum(F.col("size") * F.col("examples"))
    return grouped.agg(
        F.sum("size").alias("size"),
        F.min("trade_id").alias("trade_id"),
        pair_count.alias("met"),
    )


def _iter_pattern_aggregates(
    rows: DataFrame, patterns: Sequence[int]
) -> Iterator[DataFrame]:
    """Yield the ``_aggregate_by_pattern`` results for all rows and patterns, as DataFrames with disjoint groups.

    Rows that agree on a pattern agree on each of its fields, so they are shuffled once per high-cardinality field and
    all patterns containing that field are aggregated within partitions. The value is then set to null so that later
    passes neither shuffle nor count it again. Hot keys too large for one task keep their value and are deferred to the
    next field. The remaining rows contain many duplicates, so they are pre-aggregated before being exploded by pattern.
    """
    num_partitions = rows.count() // (_TASK_SLICES * SLICE_ROWS) + 1
    remaining = rows
    for field in _HIGH_CARDINALITY_FIELDS:
        hot_keys = find_hot_keys(rows, field).filter(F.col("slices") > _TASK_SLICES)
        flagged = remaining.join(F.broadcast(hot_keys), field, "left")
        partitioned = flagged.filter(
            F.isnotnull(field) & F.isnull("slices")
        ).repartition(num_partitions, field)
        field_patterns = [
            pattern for pattern in patterns if pattern & _FIELD_BITS[field]
        ]
        yield _aggregate_by_pattern(
            _by_pattern(partitioned, field_patterns), F.lit(1), field
        )
        remaining = flagged.withColumn(
            field, F.when(F.isnotnull("slices"), F.col(field))
        ).drop("slices")
    preaggregated = remaining.groupBy(*MATCH_FIELDS, "confirmed", "orphan").agg(
        F.count("*").alias("copies"), F.min("trade_id").alias("trade_id")
    )
    yield _aggregate_by_pattern(_by_pattern(preaggregated, patterns), F.col("copies"))


def _aggregate_by_pattern(
    rows: DataFrame, row_weight: Column, *partition_cols: str
) -> DataFrame:
    """Compute the two trade ``groups`` and the ``examples`` and ``orphans`` counts per pattern and field values.

    Each row is counted ``row_weight`` times. Including the input's ``partition_cols`` in the grouping key lets Spark
    avoid another shuffle.
    """

    def weighted_count(condition: Column) -> Column:
        return F.sum(F.when(condition, row_weight).otherwise(0))

    def summarize_trades(confirmed: bool) -> Column:
        in_group = F.col("confirmed") == confirmed
        size = weighted_count(in_group)
        min_trade_id = F.min(F.when(in_group, F.col("trade_id")))
        return F.struct(
            F.lit(confirmed).alias("confirmed"),
            size.alias("size"),
            min_trade_id.alias("trade_id"),
        )

    aggregated = rows.groupBy(*partition_cols, "shared", "pattern").agg(
        F.array(summarize_trades(True), summarize_trades(False)).alias("groups"),
        weighted_count(~F.col("orphan")).alias("examples"),
        weighted_count(F.col("orphan")).alias("orphans"),
    )
    return aggregated.drop(*partition_cols)


def _by_pattern(rows: DataFrame, patterns: Sequence[int]) -> DataFrame:
    """Explode to one row per pattern with no null fields, adding a 64-bit hash of those fields as ``shared``."""
    pattern = F.col("pattern")
    fields_present = all_of(
        _pattern_excludes_field(pattern, field) | F.isnotnull(field)
        for field in MATCH_FIELDS
    )
    values_hash = F.xxhash64(
        *(
            F.when(~_pattern_excludes_field(pattern, field), F.col(field))
            for field in MATCH_FIELDS
        )
    )
    exploded = rows.withColumn("pattern", F.explode(F.lit(list(patterns))))
    return exploded.filter(fields_present).withColumn("shared", values_hash)


def _likelihood_ratio(
    pattern_counts: Counter, groups: DataFrame, trade_count: int
) -> Column:
    """Return the likelihood ratio of each row's pattern for a true match versus a random confirmation-trade pair."""
    pair_counts = _collect_totals_by_key(groups, "pattern", weight="met")

    def estimate_ratio(pattern: int) -> float:
        true_matches = sum(
            count
            for observed, count in pattern_counts.items()
            if observed & pattern == pattern
        )
        chance_matches = (pair_counts[pattern] - true_matches + _SMOOTHING) / max(
            trade_count, 1
        )
        return (pattern_counts[pattern] + _SMOOTHING) / chance_matches

    return switch(
        F.col("pattern"),
        {
            pattern: estimate_ratio(pattern)
            for pattern in _select_agreement_patterns(pattern_counts)
        },
    )


def _prior_probability(pattern_counts: Counter, trades: Counter) -> Column:
    """Return a trade's prior match probability, using the duplicate confirmation rate for already confirmed trades."""
    confirmed_count = trades[True]
    unconfirmed_count = trades[False]
    duplicate_rate = (pattern_counts.total() - confirmed_count + _SMOOTHING) / (
        pattern_counts.total() + 2 * _SMOOTHING
    )
    return F.when(
        F.col("confirmed"), duplicate_rate / max(confirmed_count, 1)
    ).otherwise((1 - duplicate_rate) / max(unconfirmed_count, 1))


def _select_best_matches(orphans: DataFrame, min_confidence: float) -> DataFrame:
    """Select the best of each orphan's ``groups`` and normalize its odds over all candidates and the no-match case."""
    best = F.col("best")
    confidence = F.col("confidence")

    def add_odds(acc: Column, candidate: Column) -> Column:
        # The best group's trades also appear under each subset of its pattern; subtract them to avoid double counting.
        is_subpattern = (
            candidate["pattern"].bitwiseAND(best["pattern"]) == candidate["pattern"]
        )
        overlap = F.when(
            is_subpattern & (candidate["confirmed"] == best["confirmed"]), best["size"]
        ).otherwise(0)
        return acc + candidate["odds"] * (candidate["size"] - overlap)

    total_odds = F.aggregate("groups", 1 + best["odds"] * best["size"], add_odds)
    scored = orphans.withColumn("best", F.array_max("groups")).withColumn(
        "confidence", best["odds"] / total_odds
    )
    status = (
        F.when(best.isNull(), "unmatched")
        .when(confidence >= min_confidence, "matched")
        .otherwise("review")
    )
    differing_fields = concat_matching_names(
        {
            field: _pattern_excludes_field(best["pattern"], field)
            for field in MATCH_FIELDS
        }
    )
    return scored.select(
        *_CONFIRMATION_KEY,
        "stated_trade_id",
        status.alias("status"),
        "best.trade_id",
        confidence,
        best["size"].alias("equal_candidates"),
        F.when(best.isNotNull(), differing_fields).alias("differing_fields"),
    )
