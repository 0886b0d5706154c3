"""Operators for trading lines in a key-value cache, stored as ``cache_key``, ``field_name``, ``field_value`` rows.

Each trading line is stored as a hash under the key ``entity:<entity_id>:tl:<line_id>``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields of a trading line's hash.
LINE_FIELDS = ("entity_id", "alt_a", "alt_b", "market", "line_id", "currency")


def pivot_hashes(cache: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pivot the cache to one row per key with a column for each of ``fields``; missing fields are null.

    Uses a single aggregation because ``pivot`` would shuffle twice.
    """
    name = F.col("field_name")
    value = F.col("field_value")
    columns = (F.max(F.when(name == field, value)).alias(field) for field in fields)
    return (
        _with_key_hash(cache)
        .groupBy("key_hash", "cache_key")
        .agg(*columns)
        .drop("key_hash")
    )


def unpivot_hashes(hashes: DataFrame) -> DataFrame:
    """Unpivot each non-null column other than ``cache_key`` into a cache row. Inverse of ``pivot_hashes``."""
    return hashes.unpivot("cache_key", None, "field_name", "field_value").filter(
        "field_value IS NOT NULL"
    )


def fetch_hashes(
    cache: DataFrame, keys: DataFrame, fields: Sequence[str] = LINE_FIELDS
) -> DataFrame:
    """Return the pivoted hashes whose ``cache_key`` is in ``keys``. Cache misses are omitted."""
    return pivot_hashes(
        cache.join(keys.select("cache_key"), "cache_key", "left_semi"), fields
    )


def get_line_cache_keys(lines: DataFrame) -> DataFrame:
    """Return the ``cache_key`` of each trading line."""
    return lines.select(_line_cache_key())


def lines_to_cache_rows(lines: DataFrame) -> DataFrame:
    """Convert trading lines to cache rows, omitting null fields."""
    return unpivot_hashes(lines.select(_line_cache_key(), *LINE_FIELDS))


def build_reverse_index(cache: DataFrame, field: str = "alt_a") -> DataFrame:
    """Build a reverse index from the cached values of ``field`` to trading line cache keys."""
    return _filter_line_fields(cache, [field]).select(
        F.col("field_value").alias(field), "cache_key"
    )


def compute_line_changes(cache: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes needed to sync the cached trading lines with ``lines``.

    Keys that are not trading lines and fields outside ``LINE_FIELDS`` are ignored.
    """
    cached = _with_key_hash(_filter_line_fields(cache, LINE_FIELDS)).withColumnRenamed(
        "field_value", "old_value"
    )
    desired = _with_key_hash(lines_to_cache_rows(lines)).withColumnRenamed(
        "field_value", "new_value"
    )
    old, new = F.col("old_value"), F.col("new_value")
    action = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changes = cached.join(
        desired, ["key_hash", "cache_key", "field_name"], "full"
    ).filter(~old.eqNullSafe(new))
    return changes.select("cache_key", "field_name", action.alias("action"), old, new)


def _with_key_hash(cache: DataFrame) -> DataFrame:
    """Add a numeric leading sort key. Spark's fast string sort uses an 8-byte prefix, which all cache keys share."""
    return cache.withColumn("key_hash", F.xxhash64("cache_key"))


def _line_cache_key() -> Column:
    return F.concat(F.lit("entity:"), "entity_id", F.lit(":tl:"), "line_id").alias(
        "cache_key"
    )


def _filter_line_fields(cache: DataFrame, fields: Sequence[str]) -> DataFrame:
    key = F.col("cache_key")
    return cache.filter(
        key.startswith("entity:")
        & key.contains(":tl:")
        & F.col("field_name").isin(*fields)
    )
