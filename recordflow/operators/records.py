"""Build canonical records, listings and reverse pointers from the current trading lines.

A record holds all of an entity's identifiers in one row, so its size grows with the entity. Lookups that need only one
listing or pointer join the flat ``listings`` or ``reverse_pointers`` instead, without building a record.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.components import connected_components
from recordflow.operators.keyed import join_lookup
from recordflow.sources.workspace import materialize

# Maps each of a listing's two alternate ID schemes to the other.
OTHER_SCHEME = {"alt_a": "alt_b", "alt_b": "alt_a"}
ALT_SCHEMES = tuple(OTHER_SCHEME)

# Maps each ID array column of a record to its source column in the trading lines.
ID_LIST_COLUMNS = {"sedols": "sedol", "alt_a_ids": "alt_a", "alt_b_ids": "alt_b"}

# Columns that a listing takes from its first line; ``other_id`` is its ID in the other scheme.
LISTING_DETAIL_COLUMNS = ("other_id", "market", "market_code", "market_id", "currency")

# Entities that share a value in any of these columns are the same security.
LINKING_COLUMNS = ("isin", "cusip", "sedol", "alt_a", "alt_b")


def explode_identifiers(
    lines_df: DataFrame, scheme_cols: Mapping[str, str], *keep_cols: str
) -> DataFrame:
    """Unpivot each line's non-null IDs into ``alt_id`` and ``scheme``; ``scheme_cols`` maps schemes to columns."""
    id_structs = (
        F.struct(F.col(column).alias("alt_id"), F.lit(scheme).alias("scheme"))
        for scheme, column in scheme_cols.items()
    )
    return lines_df.select(F.inline(F.array(*id_structs)), *keep_cols).filter(
        "alt_id IS NOT NULL"
    )


def explode_alternate_ids(lines_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply ``explode_identifiers`` to the two alternate ID schemes."""
    return explode_identifiers(
        lines_df, {scheme: scheme for scheme in ALT_SCHEMES}, *keep_cols
    )


def owners(identifiers_df: DataFrame) -> DataFrame:
    """Count the distinct entities per ``alt_id`` and ``scheme``, setting ``entity_id`` only if there is exactly one."""
    distinct_df = identifiers_df.select("alt_id", "scheme", "entity_id").distinct()
    return distinct_df.groupBy("alt_id", "scheme").agg(
        F.when(F.count("*") == 1, F.min("entity_id")).alias("entity_id"),
        F.count("*").alias("entity_count"),
    )


def reverse_pointers(lines_df: DataFrame) -> DataFrame:
    """Index entities by alternate ID. An ID with multiple entities is flagged ambiguous, with a null ``entity_id``."""
    return owners(explode_alternate_ids(lines_df, "entity_id")).select(
        "scheme",
        "alt_id",
        F.concat_ws(":", "scheme", "alt_id").alias("pointer_key"),
        "entity_id",
        "entity_count",
        (F.col("entity_count") > 1).alias("ambiguous"),
    )


def build_canonical_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per entity with its first non-null ISIN and CUSIP, sorted arrays of other IDs, and line count."""
    row_no = F.col("row_no")
    return lines_df.groupBy("entity_id").agg(
        *(
            F.min_by(column, F.when(F.isnotnull(column), row_no)).alias(column)
            for column in ("isin", "cusip")
        ),
        *(
            F.sort_array(F.collect_set(column)).alias(name)
            for name, column in ID_LIST_COLUMNS.items()
        ),
        F.count("*").alias("line_count"),
    )


def with_comma_separated_ids(records_df: DataFrame) -> DataFrame:
    """Convert any ID array columns in ``records_df`` to comma-separated strings."""
    return records_df.withColumns(
        {
            name: F.array_join(name, ",")
            for name in ID_LIST_COLUMNS
            if name in records_df.columns
        }
    )


def listings(lines_df: DataFrame) -> DataFrame:
    """Return one row per entity, scheme and alternate ID, with its first line's details and all of its line IDs."""
    other_id = F.when(F.col("scheme") == "alt_a", F.col("alt_b")).otherwise(
        F.col("alt_a")
    )
    exploded_df = explode_alternate_ids(lines_df, "*").withColumn("other_id", other_id)
    grouped_df = exploded_df.groupBy("alt_id", "scheme", "entity_id").agg(
        F.min_by(F.struct(*LISTING_DETAIL_COLUMNS), "row_no").alias("details"),
        F.sort_array(F.collect_list("line_id")).alias("line_ids"),
    )
    return grouped_df.select("entity_id", "scheme", "alt_id", "details.*", "line_ids")


def build_listing_maps(lines_df: DataFrame) -> DataFrame:
    """Return one row per entity that has listings, with a ``<scheme>_listings`` map per scheme sorted by ``alt_id``."""
    entry = F.struct("alt_id", F.struct(*LISTING_DETAIL_COLUMNS, "line_ids"))
    entries_by_scheme = {
        scheme: F.collect_list(F.when(F.col("scheme") == scheme, entry))
        for scheme in ALT_SCHEMES
    }
    map_exprs = (
        F.map_from_entries(F.sort_array(entries)).alias(f"{scheme}_listings")
        for scheme, entries in entries_by_scheme.items()
    )
    return listings(lines_df).groupBy("entity_id").agg(*map_exprs)


def build_full_records(lines_df: DataFrame) -> DataFrame:
    """Join the canonical records to their listing maps. Entities without listings get empty maps."""
    records_df = build_canonical_records(lines_df).join(
        build_listing_maps(lines_df), "entity_id", "left"
    )
    map_cols = [f"{scheme}_listings" for scheme in ALT_SCHEMES]
    return records_df.withColumns(
        {name: F.coalesce(name, F.create_map()) for name in map_cols}
    )


def group_linked_entities(lines_df: DataFrame) -> DataFrame:
    """Group entities that share an identifier, directly or transitively, under their smallest ``entity_id``.

    Entities that share an identifier each get an edge only to the smallest of them, so the edge count grows linearly
    with the number of lines rather than quadratically.
    """
    lines_df = materialize(lines_df.select("entity_id", *LINKING_COLUMNS))
    identifiers_df = explode_identifiers(
        lines_df, {column: column for column in LINKING_COLUMNS}, "entity_id"
    )
    hubs_df = identifiers_df.groupBy("alt_id", "scheme").agg(
        F.min("entity_id").alias("hub"), F.max("entity_id").alias("last")
    )
    edges_df = join_lookup(
        identifiers_df, hubs_df.filter("hub != last"), ["alt_id", "scheme"], "inner"
    ).select("entity_id", "hub")

    components_df = connected_components(edges_df).toDF("entity_id", "group_id")
    group_sizes_df = components_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    entities_df = (
        lines_df.select("entity_id").distinct().join(components_df, "entity_id", "left")
    )
    grouped_df = entities_df.withColumn("group_id", F.coalesce("group_id", "entity_id"))
    return (
        join_lookup(grouped_df, group_sizes_df, ["group_id"])
        .select("entity_id", "group_id", "group_size")
        .fillna({"group_size": 1})
    )
