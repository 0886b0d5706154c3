"""Flag documents whose statistics are outliers for their language and source, using only DataFrame functions.

The baseline is estimated from the corpus itself with robust statistics, so outliers can't inflate the thresholds.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.frames import WORD_PATTERN, materialize_for_join, require
from recordflow.llm.robust import RobustCovariance, chi_square_quantile
from recordflow.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` and ``source`` with its text counts, which are all 0 for null text.

    The counts are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_capitals``, ``n_lines``
    (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words
    covered by any 8-gram that occurs more than once in the text).
    """
    text = F.coalesce("text", F.lit(""))
    passthrough_columns = ["doc_id", "lang", "source"]
    tokenized = docs.select(
        *passthrough_columns,
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
    }
    return _with_repeated_word_count(tokenized).select(
        *passthrough_columns,
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def flag_outliers(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    support_fraction: float = 0.7,
    confidence: float = 0.9999,
    min_group: int = 100,
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed`` and ``kept`` flags and a Mahalanobis ``distance``.

    A document fails the base rules if it has fewer than ``min_words`` words or too many repeated words. The rest are
    compared with the most concentrated ``support_fraction`` of their language and source, and kept if their distance is
    within the ``confidence`` region of a normal distribution. Groups with fewer than ``min_group`` documents can't be
    estimated reliably, so they fall back to the whole language, then to the whole corpus.

    A null language or source is treated as its own category. Null and empty texts fail the base rules and have a null
    distance. Rows with a null or duplicate ID are all counted and scored, and identical rows get identical results.
    Other columns are ignored, and empty input gives an empty result.
    """
    require(
        0.5 <= support_fraction < 1 and 0 < confidence < 1,
        "The support must be from 0.5, and both shares under 1",
    )
    require(min_words >= 1, "min_words must be positive")
    num_words = F.col("n_words")
    base_failed = (num_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * num_words
    )
    statistics = materialize(
        text_statistics(docs).withColumn("base_failed", base_failed)
    )

    features = {
        name: F.when(~F.col("base_failed"), value)
        for name, value in _build_features().items()
    }
    scopes = {
        "group": F.xxhash64(F.lit("lang"), "lang", F.lit("source"), "source"),
        "language": F.xxhash64(F.lit("lang"), "lang"),
        "corpus": F.lit(0).cast("long"),
    }
    features_df = statistics.withColumns({**features, **scopes})
    valid_df = features_df.filter("NOT base_failed")
    scope = (
        F.when(F.col("count") >= min_group, F.col("group"))
        .when(
            F.sum("count").over(Window.partitionBy("language")) >= min_group,
            F.col("language"),
        )
        .otherwise(F.col("corpus"))
    )
    group_scopes = materialize_for_join(
        valid_df.groupBy(*scopes).count().select("group", scope.alias("scope"))
    )
    training_df = valid_df.select(
        F.explode(F.array(*scopes)).alias("scope"), *features
    ).join(group_scopes, "scope", "left_semi")

    covariance = RobustCovariance(list(features), support_fraction)
    with_estimates = features_df.join(group_scopes, "group", "left").join(
        covariance.fit(training_df), "scope", "left"
    )
    distance = F.round(F.sqrt(covariance.squared_distance), 6)
    is_inlier = F.coalesce(
        distance <= math.sqrt(chi_square_quantile(confidence, len(features))),
        F.lit(False),
    )
    return with_estimates.select(
        *statistics.columns, is_inlier.alias("kept"), distance.alias("distance")
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, computed from ``words`` with per-row array functions to avoid a shuffle.

    N-grams are compared by a 64-bit hash, built by combining pairs of half-length n-grams. They are only sorted when
    the text contains duplicates, to find where those start.
    """

    def zip_with_offset(
        column: str, offset: int, combine: Callable[[Column, Column], Column]
    ) -> Column:
        length = F.greatest(F.size(column) - offset, F.lit(0))
        return F.zip_with(
            F.slice(column, 1, length), F.slice(column, offset + 1, length), combine
        )

    df = df.withColumn("windows", F.col("words"))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        df = df.withColumn(
            "windows",
            zip_with_offset("windows", 1 << level, lambda a, b: F.xxhash64(a, b)),
        )
    has_duplicates = F.size(F.array_distinct("windows")) < F.size("windows")
    indexed_windows = F.transform(
        "windows",
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    duplicate_starts = zip_with_offset(
        "windows",
        1,
        lambda a, b: F.when(a.window == b.window, F.array(a.start, b.start)),
    )
    coverage_increments = zip_with_offset(
        "starts", 1, lambda a, b: F.least(b - a, F.lit(REPEAT_WINDOW))
    )
    return (
        df.withColumn("windows", F.when(has_duplicates, F.sort_array(indexed_windows)))
        .withColumn(
            "starts", F.sort_array(F.flatten(F.array_compact(duplicate_starts)))
        )
        .withColumn(
            "n_repeat_words",
            F.zeroifnull(
                F.aggregate(
                    coverage_increments, F.lit(REPEAT_WINDOW), lambda acc, x: acc + x
                )
            ),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build ratios, log- or sqrt-transformed to be roughly normal and divided by their minimum meaningful spread."""
    num_words = F.col("n_words")
    num_chars = F.col("word_chars")
    num_lines = F.col("n_lines")
    return {
        "word_length": F.log(num_chars / num_words) / 0.025,
        "line_length": F.log(num_words / num_lines) / 0.3,
        "symbols": F.sqrt(F.col("n_symbols") / num_chars) / 0.03,
        "capitals": F.sqrt(F.col("n_capitals") / num_chars) / 0.04,
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / num_lines) / 0.12,
        "repeated_words": F.sqrt(F.col("n_repeat_words") / num_words) / 0.12,
    }
