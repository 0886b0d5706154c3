"""Resolve each trade's security against reference data by ``id_scheme`` and ``instrument_ref``.

Unless documented otherwise, lookups neither drop nor duplicate trades, and each joins the trades only once. Reference
data grows with the business, so it is never explicitly broadcast. A single security may account for a large share of
the feed, so every join supports splitting hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.keyed import salted_join, find_hot_keys, join_lookup
from recordflow.operators.records import (
    LISTING_DETAIL_COLUMNS,
    explode_alternate_ids,
    explode_identifiers,
    listings,
    owners,
)

# Maps each security identifier scheme that a trade may use to its column in the trading lines.
SCHEME_COLUMNS = {"entity": "entity_id", "alt_a": "alt_a", "alt_b": "alt_b"}

TRADE_JOIN_KEY = ["instrument_ref", "id_scheme"]


def deduplicate_trades(trades: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per trade with ``trade_id`` and ``columns``. Assumes redelivered trades are exact duplicates."""
    return trades.select("trade_id", *columns).distinct()


def rename_to_trade_key(reference_data: DataFrame) -> DataFrame:
    """Rename ``alt_id`` and ``scheme`` to match the trade join key."""
    return reference_data.withColumnsRenamed(
        {"alt_id": "instrument_ref", "scheme": "id_scheme"}
    )


def build_security_index(lines: DataFrame) -> DataFrame:
    """Build a reverse index from identifier to entity for all three schemes. Each entity ID maps to itself."""
    return owners(explode_identifiers(lines, SCHEME_COLUMNS, "entity_id"))


def with_record(trades: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join the record whose entity ID equals each trade's ``instrument_ref``, and add a ``found`` flag."""
    lookup_df = records.withColumn("instrument_ref", F.col("entity_id"))
    return join_lookup(trades, lookup_df, ["instrument_ref"]).withColumn(
        "found", F.isnotnull("entity_id")
    )


def with_entity(
    trades: DataFrame,
    security_index: DataFrame,
    records: DataFrame | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Enrich each trade with its ``entity_id``, the entity's columns from ``records`` and a lookup ``status``.

    The status is resolved, ambiguous, unknown or bad_scheme. ``security_index`` is the output of
    ``build_security_index``, or the alternate ID reverse index if the trades use only alternate IDs. ``details`` lists
    additional index columns to include.
    """
    lookup_df = rename_to_trade_key(security_index).select(
        *TRADE_JOIN_KEY, "entity_id", "entity_count", *details
    )
    if records is not None:
        lookup_df = join_lookup(lookup_df, records, ["entity_id"])
    status = (
        F.when(F.col("entity_count") == 1, "resolved")
        .when(F.col("entity_count") > 1, "ambiguous")
        .when(F.col("id_scheme").isin(*SCHEME_COLUMNS), "unknown")
        .otherwise("bad_scheme")
    )
    return (
        join_lookup(trades, lookup_df, TRADE_JOIN_KEY)
        .withColumn("status", status)
        .drop("entity_count")
    )


def with_security(trades: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``security``, a canonical key for all IDs of an entity. Unresolved trades use their own scheme and ID."""
    canonical_key = F.concat(F.lit("entity:"), "entity_id")
    fallback_key = F.concat(
        "id_scheme", F.lit(":"), F.nullif("instrument_ref", F.lit(""))
    )
    enriched_df = with_entity(trades, build_security_index(lines)).withColumn(
        "security", F.coalesce(canonical_key, fallback_key)
    )
    return enriched_df.drop("entity_id", "status")


def with_listing(trades: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the ``listing`` struct for each trade's alternate ID. It is null unless the ID maps to exactly one entity."""
    listing = F.struct("entity_id", *LISTING_DETAIL_COLUMNS, "line_ids")
    grouped_listings = rename_to_trade_key(listings(lines)).groupBy(*TRADE_JOIN_KEY)
    lookup_df = grouped_listings.agg(
        F.first(listing).alias("listing"), F.count("*").alias("holders")
    )
    return join_lookup(
        trades, lookup_df.filter("holders = 1").drop("holders"), TRADE_JOIN_KEY
    )


def with_market(trades: DataFrame, lines: DataFrame) -> DataFrame:
    """Add only the ``entity_id`` and ``market_code`` that ``with_listing`` would return, at much lower cost."""
    alternate_ids_df = rename_to_trade_key(
        explode_alternate_ids(lines, "entity_id", "market_code", "row_no")
    )
    lookup_df = alternate_ids_df.groupBy(*TRADE_JOIN_KEY).agg(
        F.min("entity_id").alias("entity_id"),
        F.max("entity_id").alias("last_holder"),
        F.min_by("market_code", "row_no").alias("market_code"),
    )
    return join_lookup(
        trades,
        lookup_df.filter("entity_id = last_holder").drop("last_holder"),
        TRADE_JOIN_KEY,
    )


def expand_to_lines(
    trades: DataFrame, lines: DataFrame, scheme: str = "alt_a"
) -> DataFrame:
    """Return one row per distinct trade in ``scheme`` and matching trading line. Unmatched trades keep one row."""
    trades = trades.filter(F.col("id_scheme") == scheme)
    lookup_df = lines.withColumn("instrument_ref", F.col(SCHEME_COLUMNS[scheme]))
    hot_keys_df = find_hot_keys(trades, "instrument_ref")
    return salted_join(
        deduplicate_trades(trades, "instrument_ref"),
        lookup_df,
        "instrument_ref",
        "trade_id",
        hot_keys_df,
    )
