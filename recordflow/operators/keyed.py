"""Deduplication and joins by key that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.columns import quoted
from recordflow.sources.workspace import materialize

# Target number of rows per salt bucket for a hot key.
SLICE_ROWS = 10_000

_MAX_SALTED_KEYS = 10_000
_MAX_SALT_BUCKETS = 10_000


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row for each key when sorted by ``order``.

    Spark optimizes the row number filter into a window group limit that also runs before the shuffle, so each task
    shuffles only one row per key, even for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, key)).orderBy(*order)
    )
    return rows.withColumn("_rank", row_number).filter("_rank = 1").drop("_rank")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest values in the ``order`` columns for each key."""
    return first_per_key(rows, key, [F.desc(quoted(column)) for column in order])


def get_latest_versions(
    rows: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Return the maximum value of ``version_column`` for each key."""
    return rows.groupBy(*key).agg(F.max(version_column).alias(version_column))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to an aggregated ``lookup`` table, allowing Spark to split skewed partitions of ``rows``.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate on the join key would run in the same stage as the join. The rebalance hint adds a shuffle between them.
    It also gives Spark the lookup table's actual size, so the table is broadcast if and only if it is small.
    """
    return rows.join(lookup.hint("rebalance"), list(key), how)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that have a match in ``keys``, using all of its columns as the join key."""
    return join_lookup(rows, keys, keys.columns, "left_semi").selectExpr(
        *map(quoted, rows.columns)
    )


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the most frequent values of ``key`` with their salt bucket counts (``slices``) for ``salted_join``.

    The result is capped at 10,000 keys so it can be broadcast. Any key excluded by the cap accounts for less than
    1/10,000 of the rows.
    """
    key_counts_df = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > SLICE_ROWS)
    )
    num_buckets = F.least(F.ceil(F.col("count") / SLICE_ROWS), F.lit(_MAX_SALT_BUCKETS))
    return materialize(
        key_counts_df.orderBy(F.desc("count"), key)
        .limit(_MAX_SALTED_KEYS)
        .select(key, num_buckets.alias("slices"))
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, hot: DataFrame
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` table that may have many rows per key, salting hot keys by ``row_id``.

    ``hot`` is the output of ``find_hot_keys``. Adaptive query execution detects skew from input size, so it misses
    skew caused only by join fan-out. Each row with a hot key is hashed to one salt bucket, and the lookup rows for
    that key are replicated across all of its buckets.
    """
    hot_keys_df = F.broadcast(hot.withColumnRenamed("slices", "_slices"))
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), num_buckets)
    )
    replicated_df = lookup.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [key, "_salt"], "left")
        .drop("_salt")
    )
