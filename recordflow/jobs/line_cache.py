"""Synchronize a persistent copy of the trading line key-value cache and enrich trade feeds from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.cache import (
    LINE_FIELDS,
    fetch_hashes,
    pivot_hashes,
    compute_line_changes,
    build_reverse_index,
)
from recordflow.operators.keyed import last_per_key, semi_join
from recordflow.operators.lookups import expand_to_lines
from recordflow.sources.tables import DEFAULT_BUCKETS, KeyedTable, Table
from recordflow.sources.workspace import materialize, write_parquet


class PersistentLineCache:
    """A persistent copy of the cache and its reverse index from ``alt_a`` to line keys. Both support key lookups."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        # Deletes are tombstones that supersede earlier rows: a null value for fields, present=false for index entries.
        get_latest_values = partial(
            last_per_key, key=["cache_key", "field_name"], order=["commit"]
        )
        get_latest_entries = partial(
            last_per_key, key=["alt_a", "cache_key"], order=["commit"]
        )
        self._fields = KeyedTable(
            spark, f"{path}/hashes", get_latest_values, "cache_key", buckets
        )
        self._index = KeyedTable(
            spark, f"{path}/index", get_latest_entries, "alt_a", buckets
        )
        self._changes = Table(spark, f"{path}/changes")

    def load(self, snapshot: DataFrame) -> None:
        """Overwrite the stored fields and reverse index from a cache snapshot."""
        self._index.replace(
            build_reverse_index(snapshot).withColumn("present", F.lit(True))
        )
        self._fields.replace(snapshot)

    def read(self) -> DataFrame:
        """Return all cached fields, excluding tombstones."""
        return self._fields.read().filter("field_value IS NOT NULL")

    def index(self) -> DataFrame:
        """Return ``alt_a`` and ``cache_key`` for every cached trading line that has an ``alt_a`` ID."""
        return self._index.read().filter("present").drop("present")

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Look up trading lines by ``alt_a`` and pivot their fields to columns, reading only the matching buckets."""
        cache_keys = materialize(
            self._index.fetch(ids).filter("present").select("cache_key")
        )
        return pivot_hashes(self._fields.fetch(cache_keys), LINE_FIELDS)

    def enrich(self, feed: DataFrame) -> DataFrame:
        """Expand each ``alt_a`` trade to one row per cached trading line of its listing."""
        return expand_to_lines(
            feed, self.fetch(materialize(_get_distinct_alt_a_ids(feed)))
        )

    def synchronise(self, trading_lines: DataFrame) -> DataFrame:
        """Update the cache to match ``trading_lines``, writing only changed fields, and return the changes."""
        self._changes.replace(compute_line_changes(self.read(), trading_lines))
        changes = self._changes.read()
        self.apply(changes)
        return changes

    def apply(self, changes: DataFrame) -> None:
        """Upsert a change set into the index and then the hashes. This operation is idempotent."""
        id_changes = changes.filter("field_name = 'alt_a'").unpivot(
            "cache_key", ["old_value", "new_value"], "side", "alt_a"
        )
        self._index.upsert(
            id_changes.dropna().select(
                "alt_a", "cache_key", (F.col("side") == "new_value").alias("present")
            )
        )
        self._fields.upsert(
            changes.select(
                "cache_key", "field_name", F.col("new_value").alias("field_value")
            )
        )


def enrich_from_cache(feed: DataFrame, cache: DataFrame, output_path: str) -> DataFrame:
    """Expand each ``alt_a`` trade to one row per cached trading line of its listing and write to a new directory.

    The feed's distinct IDs are looked up in the reverse index first, so only the required hashes are fetched.
    """
    hashes = fetch_hashes(
        cache, semi_join(build_reverse_index(cache), _get_distinct_alt_a_ids(feed))
    )
    return write_parquet(expand_to_lines(feed, hashes), output_path)


def _get_distinct_alt_a_ids(feed: DataFrame) -> DataFrame:
    return (
        feed.filter("id_scheme = 'alt_a'")
        .select(F.col("instrument_ref").alias("alt_a"))
        .distinct()
    )
