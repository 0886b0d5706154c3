"""Evaluate any number of saved searches in one scan of the records, joining them as data to keep them out of the plan.

Each record value maps to a *join key*: strings are keyed by value, and numbers and dates by their range bin. Each
search is indexed by the keys that its most selective filter can accept. Records are equi-joined to searches on this
key, and the candidate pairs are checked against all of the search's filters and counted before any further shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.conditions import (
    COMPARISONS,
    list_field_paths,
    extract_path_values,
)
from recordflow.operators.search import decode_filters
from recordflow.sources.workspace import materialize

_MAX_BIN = 100
_DAYS_PER_BIN = 365


def count_saved_search_matches(
    records_df: DataFrame,
    filters_df: DataFrame,
    mappings_df: DataFrame,
    index_name: str,
) -> DataFrame:
    """Count the records that match each saved search on one index.

    A search with an invalid filter is reported as not ``runnable`` and doesn't block the other searches.
    """
    index_filter = F.col("index_name") == index_name
    decoded_df = decode_filters(
        filters_df.filter(index_filter), mappings_df.filter(index_filter)
    )
    decoded_df = materialize(decoded_df.fillna({"comparison": "eq"}))
    # Safe to collect: there are at most three (kind, value_path) pairs per record field.
    field_specs_df = (
        decoded_df.filter(F.col("value_path").isin(list_field_paths(records_df.schema)))
        .select("kind", "value_path")
        .distinct()
    )
    field_specs = sorted(map(tuple, field_specs_df.collect()))
    searches_df = materialize(_compile_searches(decoded_df, field_specs))

    counts_df = searches_df.select(
        "search_id",
        "runnable",
        F.when(F.col("runnable"), F.lit(0)).cast("long").alias("matches"),
    )
    if field_specs:
        counts_df = counts_df.union(
            _match_records(records_df, searches_df, field_specs).select(
                "search_id", "runnable", F.lit(1)
            )
        )
    return counts_df.groupBy("search_id", "runnable").agg(
        F.sum("matches").alias("match_count")
    )


def _range_bin(kind: Column, number: Column) -> Column:
    """Bin dates by 365-day period and numbers by power of two. The bin index is monotonically non-decreasing."""
    scaled = F.when(kind == "range", number / _DAYS_PER_BIN).otherwise(
        F.signum(number) * F.log2(1 + F.abs(number))
    )
    return F.floor(F.least(F.greatest(scaled, F.lit(-_MAX_BIN)), F.lit(_MAX_BIN)))


def _compile_searches(
    decoded_df: DataFrame, field_specs: list[tuple[str, str]]
) -> DataFrame:
    """Return one row per search with its join ``keys`` and filter predicates (``tests``).

    Each predicate holds terms or bounds. Its ``reading`` is an index into ``field_specs``, or -1 for a missing field.
    """
    kind = F.col("kind")
    comparison = F.col("comparison")
    number = F.col("number_value")
    spec_names = F.lit([":".join(spec) for spec in field_specs]).cast("array<string>")
    spec_index = (
        F.array_position(spec_names, F.concat_ws(":", kind, "value_path")) - 1
    ).cast("int")
    low = F.when(kind == "range", F.unix_date("start_date")).when(
        comparison.isin("lt", "le"), -math.inf
    )
    high = F.when(kind == "range", F.unix_date("end_date")).when(
        comparison.isin("gt", "ge"), math.inf
    )
    low = low.otherwise(number)
    high = high.otherwise(number)
    exclusive_bound = F.when(comparison.isin("lt", "gt"), number)
    predicate = F.struct(
        spec_index.alias("reading"),
        "terms",
        low.alias("low"),
        high.alias("high"),
        exclusive_bound.alias("excluded"),
    )
    terms_or_bins = F.coalesce(
        "terms",
        F.sequence(_range_bin(kind, low), _range_bin(kind, high)).cast("array<string>"),
    )
    join_keys = F.array_distinct(
        F.transform(terms_or_bins, lambda x: F.xxhash64(spec_index, x))
    )

    is_valid = (
        F.isnull("problem")
        & F.isnotnull("field_type")
        & ((kind != "number") | comparison.isin(*COMPARISONS))
    )
    return decoded_df.groupBy("search_id").agg(
        F.bool_and(is_valid).alias("runnable"),
        F.collect_list(predicate).alias("tests"),
        F.min_by(
            join_keys, F.struct(F.isnull("terms"), F.size(join_keys), "filter_id")
        ).alias("keys"),
    )


def _match_records(
    records_df: DataFrame, searches_df: DataFrame, field_specs: list[tuple[str, str]]
) -> DataFrame:
    """Return one row for each matching pair of record and runnable search."""

    def build_join_keys(spec_index: int, kind: str) -> Column:
        def hash_value(value: Column) -> Column:
            return F.xxhash64(
                F.lit(spec_index),
                F.coalesce(
                    value.text, _range_bin(F.lit(kind), value.number).cast("string")
                ),
            )

        return F.transform(F.col("values")[spec_index], hash_value)

    def evaluate_predicate(predicate: Column) -> Column:
        def is_match(value: Column) -> Column:
            in_range = value.number.between(
                predicate.low, predicate.high
            ) & ~value.number.eqNullSafe(predicate.excluded)
            return F.coalesce(F.array_contains(predicate.terms, value.text), in_range)

        return F.exists(F.get("values", predicate.reading), is_match)

    values_df = records_df.select(
        F.array(
            *(extract_path_values(records_df.schema, *spec) for spec in field_specs)
        ).alias("values")
    )
    record_keys = F.array_distinct(
        F.concat(
            *(
                build_join_keys(index, kind)
                for index, (kind, _) in enumerate(field_specs)
            )
        )
    )
    keyed_df = values_df.withColumn("own_keys", record_keys).withColumn(
        "key", F.explode_outer("own_keys")
    )
    candidates_df = keyed_df.join(
        searches_df.filter("runnable").withColumn("key", F.explode("keys")), "key"
    )
    # A record with an array field can join to a search on several keys; keep only the lowest to avoid double counting.
    return candidates_df.filter(
        F.forall("tests", evaluate_predicate)
        & (F.col("key") == F.array_min(F.array_intersect("own_keys", "keys")))
    )
