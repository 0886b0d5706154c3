"""Build a catalog of the dotted field paths and types in search index mappings.

``mappings`` holds one JSON document, ``mapping_json``, per ``index_name`` and ``mapping_version``, and may contain
duplicate rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.index_mappings import CONTAINER_TYPES, extract_mapping_entries
from recordflow.operators.keyed import get_latest_versions, last_per_key, join_lookup
from recordflow.operators.ordered import RunningAggregate, with_running_aggregates
from recordflow.sources.workspace import materialize

# Field types that are compared numerically.
NUMERIC_TYPES = (
    "byte",
    "short",
    "integer",
    "long",
    "float",
    "half_float",
    "double",
    "scaled_float",
)

_VERSION_KEY = ("index_name", "mapping_version")
_DOCUMENT_KEY = (*_VERSION_KEY, "digest", "readable")


def is_numeric() -> Column:
    """Return whether a catalog row's type is numeric; false for an unknown path."""
    return F.col("field_type").isin(*NUMERIC_TYPES).eqNullSafe(True)


def value_path() -> Column:
    """Return the path a search reads values from: the parent path for a multi-field, otherwise the field's own."""
    return F.coalesce("parent_path", "field_path").alias("value_path")


def field_catalog(mappings: DataFrame) -> DataFrame:
    """List every version's searchable fields: ``field_path``, ``field_type``, ``depth`` and a multi-field's parent."""
    return _flatten_documents(_distinct_versions(mappings), _searchable_entries())


def get_latest_catalog(mappings: DataFrame) -> DataFrame:
    """Return the catalog of each index's latest version. Older versions are never parsed or used as a fallback."""
    return _flatten_documents(
        last_per_key(mappings, ["index_name"], ["mapping_version"]),
        _searchable_entries(),
    )


def build_field_tree(mappings: DataFrame) -> DataFrame:
    """Return the ``field_catalog`` rows plus container fields, which are flagged by ``is_container``."""
    tree = _flatten_documents(_distinct_versions(mappings), F.col("entries"))
    return tree.withColumn("is_container", F.col("field_type").isin(*CONTAINER_TYPES))


def get_multi_fields(mappings: DataFrame) -> DataFrame:
    """Return each multi-field under ``fields``, such as a text field's keyword subfield, with its parent path."""
    multi_fields = _explode_entries(
        _distinct_versions(mappings), F.col("entries")
    ).filter("entry.parent_path IS NOT NULL")
    return (
        multi_fields.select(*_VERSION_KEY, "digest", "entry.*")
        .drop("depth")
        .distinct()
        .drop("digest")
    )


def with_field_types(paths: DataFrame, mappings: DataFrame) -> DataFrame:
    """Look up each row's ``index_name`` and ``field_path`` in the index's latest version.

    Adds ``field_type`` (null if unknown), ``is_numeric`` and ``value_path``.
    """
    catalog = get_latest_catalog(mappings).select(
        "index_name", "field_path", "field_type", value_path()
    )
    return join_lookup(paths, catalog, ["index_name", "field_path"]).withColumn(
        "is_numeric", is_numeric()
    )


def with_latest_version(df: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the latest ``mapping_version`` of each row's index, even if unparseable; null for an unknown index."""
    return join_lookup(
        df,
        get_latest_versions(mappings, ["index_name"], "mapping_version"),
        ["index_name"],
    )


def detect_schema_drift(mappings: DataFrame) -> DataFrame:
    """Return the paths added, removed or retyped between consecutive parseable versions.

    Versions are compared as whole path-to-type maps, so the comparison outputs only the changed paths.
    """
    deduplicated = _deduplicate_paths(
        _explode_entries(_distinct_versions(mappings), _searchable_entries())
    )
    type_entry = F.when(
        F.col("entry").isNotNull(), F.struct("entry.field_path", "entry.field_type")
    )
    parsed = deduplicated.groupBy(*_DOCUMENT_KEY).agg(
        F.map_from_entries(F.collect_list(type_entry)).alias("types")
    )
    valid_versions = (
        materialize(parsed).filter("readable").select(*_VERSION_KEY, "types")
    )
    previous = RunningAggregate(
        "last", F.struct("mapping_version", "types"), earlier_only=True
    )
    version_pairs = with_running_aggregates(
        valid_versions, "index_name", "mapping_version", {"previous": previous}
    )

    type_pairs = F.map_zip_with(
        "previous.types",
        "types",
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    old_type = F.col("change.old")
    new_type = F.col("change.new")
    changes = version_pairs.select(
        "*", F.explode(type_pairs).alias("field_path", "change")
    ).filter(~old_type.eqNullSafe(new_type))
    return changes.select(
        *_VERSION_KEY,
        "field_path",
        F.col("previous.mapping_version").alias("previous_version"),
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "removed")
        .otherwise("retyped")
        .alias("change_kind"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
    )


def find_type_conflicts(mappings: DataFrame) -> DataFrame:
    """Return the paths whose type differs across indexes, with one row per path and type."""
    type_usage = (
        get_latest_catalog(mappings)
        .groupBy("field_path", "field_type")
        .agg(
            F.count("*").alias("index_count"), F.min("index_name").alias("first_index")
        )
    )
    # Each window partition has only one row per type, regardless of how many indexes share the path.
    path_window = Window.partitionBy("field_path")
    numeric = is_numeric()
    type_stats = type_usage.withColumns(
        {
            "type_count": F.count("*").over(path_window),
            "mixes_numeric": F.bool_or(numeric).over(path_window)
            & F.bool_or(~numeric).over(path_window),
        }
    )
    return type_stats.filter("type_count > 1").drop("type_count")


def _distinct_versions(mappings: DataFrame) -> DataFrame:
    return mappings.select(*_VERSION_KEY, "mapping_json").distinct()


def _searchable_entries() -> Column:
    """Filter container fields out of ``entries``."""
    return F.filter(
        "entries",
        lambda entry: entry.parent_path.isNotNull()
        | ~entry.field_type.isin(*CONTAINER_TYPES),
    )


def _explode_entries(documents: DataFrame, selected_entries: Column) -> DataFrame:
    """Parse each document's ``entries`` and explode ``selected_entries`` into ``entry`` and its position, ``place``.

    A document with no selected entries yields one null entry. ``digest`` distinguishes different documents with the
    same version.
    """
    mapping_json = F.col("mapping_json")
    parsed = documents.select(
        *_VERSION_KEY,
        F.xxhash64(mapping_json).alias("digest"),
        extract_mapping_entries(mapping_json).alias("entries"),
    )
    flagged = parsed.withColumn("readable", F.col("entries").isNotNull())
    return flagged.select(
        *_DOCUMENT_KEY, F.posexplode_outer(selected_entries).alias("place", "entry")
    )


def _deduplicate_paths(entries: DataFrame) -> DataFrame:
    """Keep one entry per path. If dotted names collide, prefer a multi-field, then the lowest type name and depth."""
    precedence = F.struct(
        F.col("entry.parent_path").isNull(), "entry.field_type", "entry.depth", "place"
    )
    return entries.groupBy(*_DOCUMENT_KEY, "entry.field_path").agg(
        F.min_by("entry", precedence).alias("entry")
    )


def _flatten_documents(documents: DataFrame, selected_entries: Column) -> DataFrame:
    return _deduplicate_paths(
        _explode_entries(documents, selected_entries).filter("entry IS NOT NULL")
    ).select(*_VERSION_KEY, "entry.*")
