"""Queries that build, export and cache instrument reference data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.line_cache import PersistentLineCache
from recordflow.jobs.reference_store import (
    ReferenceStore,
    TradingLinesTable,
    export_hashes,
    export_json,
)
from recordflow.operators import cache, records
from recordflow.operators.restatements import build_line_history
from recordflow.operators.sheets import current_lines, fill_down
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import materialize, new_folder_path, write_parquet

_LINE_COLUMNS = (
    "entity_id",
    "line_id",
    "sheet_id",
    "row_no",
    "isin",
    "cusip",
    "sedol",
    "alt_a",
    "alt_b",
    "market",
    "market_code",
    "market_id",
    "currency",
)


def sheet_fill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sheet rows with blank cells forward-filled."""
    return fill_down(_sheets(spark, data_dir))


def trading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current trading lines across all instrument sheets."""
    return current_lines(_sheets(spark, data_dir))


def build_reference_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines, records and pointers, and return each record with its count of unambiguous pointers."""
    store = ReferenceStore(spark, new_folder_path(spark, "reference-data"))
    store.build(_sheets(spark, data_dir))
    pointer_counts = (
        store.pointers()
        .filter("NOT ambiguous")
        .groupBy("entity_id")
        .agg(F.count("*").alias("pointer_count"))
    )
    return (
        records.with_comma_separated_ids(store.records())
        .join(pointer_counts, "entity_id", "left")
        .select(
            "entity_id",
            "isin",
            "cusip",
            *records.ID_LIST_COLUMNS,
            "line_count",
            "pointer_count"
        )
        .fillna({"pointer_count": 0})
    )


def upsert_trading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older half of the sheets into a trading lines table, then upsert the newer half."""
    sheets = _sheets(spark, data_dir)
    median_sheet_id = (
        sheets.agg(F.percentile_approx("sheet_id", 0.5, 100)).first()[0] or 0
    )
    table = TradingLinesTable(spark, new_folder_path(spark, "trading-lines"))
    table.load(sheets.filter(F.col("sheet_id") <= median_sheet_id))
    table.load(sheets.filter(F.col("sheet_id") > median_sheet_id))
    return table.read().select(*_LINE_COLUMNS)


def listing_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each entity's two listing maps, keyed by alternate ID, into one row per entry."""
    listings_by_scheme = F.create_map(
        F.lit("alt_a"), "alt_a_listings", F.lit("alt_b"), "alt_b_listings"
    )
    return (
        records.build_listing_maps(trading_lines(spark, data_dir))
        .select("entity_id", F.explode(listings_by_scheme).alias("scheme", "listings"))
        .select("entity_id", "scheme", F.explode("listings").alias("alt_id", "listing"))
        .select("entity_id", "scheme", "alt_id", "listing.*")
        .withColumn("line_ids", F.array_join("line_ids", ","))
    )


def reverse_pointers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reverse index from alternate IDs to entities."""
    return write_parquet(
        records.reverse_pointers(trading_lines(spark, data_dir)),
        new_folder_path(spark, "pointers"),
    )


def export_entity_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the canonical records as rows for a key-value cache."""
    return export_hashes(
        _load_full_records(spark, data_dir), new_folder_path(spark, "entity-hashes")
    )


def export_line_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current trading lines as rows for populating an empty key-value cache."""
    return write_parquet(
        cache.lines_to_cache_rows(trading_lines(spark, data_dir)),
        new_folder_path(spark, "line-hashes"),
    )


def export_canonical_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one JSON document per entity."""
    return export_json(
        _load_full_records(spark, data_dir), new_folder_path(spark, "entity-documents")
    )


def fetch_line_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the cached hash for each current trading line, even if it is stale."""
    keys = cache.get_line_cache_keys(trading_lines(spark, data_dir))
    return cache.fetch_hashes(read_input(spark, data_dir, "cache_hashes"), keys)


def sync_line_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a persisted copy of the cache with the current trading lines and return the changed fields."""
    line_cache = PersistentLineCache(spark, new_folder_path(spark, "cache"))
    line_cache.load(read_input(spark, data_dir, "cache_hashes"))
    return line_cache.synchronise(trading_lines(spark, data_dir))


def maintain_line_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the cache's reverse index before and after a sync, including the lines fetched via the updated index."""
    line_cache = PersistentLineCache(spark, new_folder_path(spark, "cache"))
    line_cache.load(read_input(spark, data_dir, "cache_hashes"))
    before = line_cache.index().withColumn("before", F.lit(True))
    line_cache.synchronise(trading_lines(spark, data_dir))
    after = line_cache.fetch(line_cache.index()).withColumn("after", F.lit(True))
    status = (
        F.when(F.isnull("after"), "removed")
        .when(F.isnull("before"), "added")
        .otherwise("kept")
    )
    entries = before.join(after, ["alt_a", "cache_key"], "full")
    return entries.select(
        "alt_a", "cache_key", status.alias("status"), "entity_id", "line_id", "currency"
    )


def consolidate_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into connected components linked by shared identifiers."""
    return records.group_linked_entities(trading_lines(spark, data_dir))


def trading_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trading lines added, removed or changed by each restatement of an entity."""
    return build_line_history(_sheets(spark, data_dir))


def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "instrument_sheet")


def _load_full_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.build_full_records(materialize(trading_lines(spark, data_dir)))
