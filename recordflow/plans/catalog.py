"""Queries on the index mappings and the searches that depend on them."""

from pyspark.sql import DataFrame, SparkSession

from recordflow.jobs.catalog import write_catalog
from recordflow.operators import catalog
from recordflow.operators.saved_searches import count_saved_search_matches
from recordflow.operators.search import SearchFilter, decode_filters, search
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import new_folder_path

_ENTRY_COLUMNS = ("index_name", "mapping_version", "field_path", "field_type")


def _read_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "index_mappings")


def build_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the searchable field paths and types of every index mapping."""
    return write_catalog(
        _read_mappings(spark, data_dir), new_folder_path(spark, "field-catalog")
    ).select(*_ENTRY_COLUMNS)


def catalog_with_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full field tree of every mapping, including containers, with each entry's depth."""
    return catalog.build_field_tree(_read_mappings(spark, data_dir)).select(
        *_ENTRY_COLUMNS, "depth", "is_container"
    )


def catalog_multi_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multi-field with the parent field that supplies its value."""
    return catalog.get_multi_fields(_read_mappings(spark, data_dir))


def catalog_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields added, removed or retyped between consecutive versions of each mapping."""
    return catalog.detect_schema_drift(_read_mappings(spark, data_dir))


def catalog_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field paths whose type differs across indexes."""
    return catalog.find_type_conflicts(_read_mappings(spark, data_dir))


def lookup_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current type of the field that each saved filter references."""
    mappings = _read_mappings(spark, data_dir)
    typed_filters = catalog.with_field_types(
        read_input(spark, data_dir, "search_filters"), mappings
    )
    versioned_filters = catalog.with_latest_version(typed_filters, mappings)
    return versioned_filters.select(
        "filter_id", "mapping_version", "field_type", "is_numeric"
    )


def validate_search_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved filter's decoded value or validation error."""
    return decode_filters(
        read_input(spark, data_dir, "search_filters"), _read_mappings(spark, data_dir)
    ).selectExpr(
        "filter_id",
        "kind",
        "problem",
        "array_join(terms, '|') AS term_list",
        "number_value",
        "start_date",
        "end_date",
    )


def search_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search customers with term, numeric and date filters combined, including on fields in structs and arrays."""
    filters = [
        SearchFilter("segment.keyword", "Retail, Pension* Public"),
        SearchFilter("profile.age", " 30 ", "ge"),
        SearchFilter("price", "9.5", "gt"),
        SearchFilter("created_at", "2020-01-01,2024-12-31"),
        SearchFilter("product_details.open_quantity", "20", "gt"),
        SearchFilter("product_details.manufacturer.country", "XA,XB,XC"),
    ]
    matches = search(
        read_input(spark, data_dir, "customer_records"),
        _read_mappings(spark, data_dir),
        "customers",
        filters,
    )
    return matches.select("record_id", "segment", "profile.age", "price", "created_at")


def run_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that match each saved search on the customer index."""
    records = read_input(spark, data_dir, "customer_records")
    filters = read_input(spark, data_dir, "search_filters")
    return count_saved_search_matches(
        records, filters, _read_mappings(spark, data_dir), "customers"
    )
