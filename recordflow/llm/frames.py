"""DataFrame helpers shared by the corpus operators: shard sizing, size-checked broadcasts and hot key salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.session import spark_settings
from recordflow.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_BYTES = 64 << 20

# Minimum number of shards, so that even a small corpus is processed in parallel.
_MIN_SHARDS = 16


def require(condition: bool, message: str) -> None:
    """Validate a parameter up front, raising ``ConfigError`` if ``condition`` is false."""
    if not condition:
        raise ConfigError(message)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes rows that share a ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and total text size in bytes."""
    num_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return num_docs, text_bytes or 0


def shard_count(total_size: int, shard_size: int) -> int:
    """Return the number of shards of ``shard_size`` needed to hold ``total_size``, at least ``_MIN_SHARDS``."""
    return max(math.ceil(total_size / shard_size), _MIN_SHARDS)


def materialize_for_join(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize ``df`` for a join, with a broadcast hint if its size is within ``BROADCAST_BYTES``.

    Otherwise the join shuffles it directly from a scan, which lets adaptive query execution split skewed partitions.
    """
    materialized_df = materialize(df)
    return broadcast_if_small(
        materialized_df, materialized_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    )


def materialize_for_hash_join(df: DataFrame) -> DataFrame:
    """Materialize a few narrow rows per document for a shuffle hash join, which avoids sorting the documents' text.

    ``df`` grows with the corpus, so it is never broadcast and the query plan is the same at any scale.
    """
    return materialize(df).hint("shuffle_hash")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within ``BROADCAST_BYTES``."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Materialize the top ``n`` rows per key by ``order``, with a 1-based ``rank`` column.

    Each task keeps only its local top rows before the shuffle, so a hot key never sends all its rows to one task. Spark
    applies this window group limit optimization only up to a threshold, which is set to ``n`` here.
    """
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    with spark_settings(
        df.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(n)}
    ):
        return materialize(ranked_df.filter(F.col("rank") <= n))


def salt_cogroup_inputs(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: Sequence[str],
    salt_col: str,
    row_weight: Column,
    hash_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` to both sides of a cogroup to bound how much of ``skewed_df`` one key sends to a task.

    ``row_weight`` is the fraction of a task's capacity used by a row of ``skewed_df``. Each key gets as many salt
    buckets as it needs. Its ``skewed_df`` rows are distributed across them by hashing ``hash_col``, and its
    ``replicated_df`` rows are copied to every bucket.
    """
    hot_keys_df = materialize_for_join(
        skewed_df.groupBy(*key)
        .agg(F.ceil(F.sum(row_weight)).alias("_lanes"))
        .filter("_lanes > 1")
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))
    salt = F.pmod(F.xxhash64(hash_col, F.lit(salt_col)), num_buckets)
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    skewed_df = (
        skewed_df.join(hot_keys_df, list(key), "left")
        .withColumn(salt_col, salt)
        .drop("_lanes")
    )
    replicated_df = (
        replicated_df.join(hot_keys_df, list(key), "left")
        .withColumn(salt_col, all_salts)
        .drop("_lanes")
    )
    # Re-alias the columns to avoid ambiguous references when both sides of the cogroup derive from the same table.
    return skewed_df.toDF(*skewed_df.columns), replicated_df.toDF(
        *replicated_df.columns
    )


def sample_labels(labels: DataFrame, label_col: str, max_labels: int) -> DataFrame:
    """Sample ``doc_id`` and ``label`` for up to ``max_labels`` documents by ID hash, with a broadcast hint if small.

    Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    """
    valid_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_range_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_df = (
        label_range_df.filter("label = highest")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    return materialize_for_join(sampled_df.select("doc_id", "label"))
