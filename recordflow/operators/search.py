"""Search nested records, parsing each filter value according to its field type in the catalog."""

import logging
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import all_of
from recordflow.operators.catalog import (
    is_numeric,
    get_latest_catalog,
    value_path,
    with_field_types,
)
from recordflow.operators.conditions import (
    Condition,
    DateRange,
    Number,
    Terms,
    decode_filter_values,
    build_path_predicate,
)

logger = logging.getLogger(__name__)


class SearchFilter(NamedTuple):
    """An unparsed search filter, as entered by the user. ``comparison`` applies only to numeric fields."""

    path: str
    raw_value: str | None
    comparison: str | None = None

    def read_as(self, kind: str) -> Condition:
        """Parse the raw value into a condition of the given kind."""
        if kind == "number":
            return Number.of(self.path, self.raw_value, self.comparison)
        if kind == "range":
            return DateRange.of(self.path, self.raw_value)
        return Terms.listed(self.path, self.raw_value)


def search(
    records: DataFrame,
    mappings: DataFrame,
    index_name: str,
    filters: Sequence[SearchFilter],
) -> DataFrame:
    """Return the records that match all ``filters``, using the field types of the index's latest mapping version.

    Only the catalog rows for the filtered paths are collected. The search itself is a plain filter on the scan.
    """
    entries = (
        get_latest_catalog(mappings.filter(F.col("index_name") == index_name))
        .filter(F.col("field_path").isin([f.path for f in filters]))
        .select("field_path", value_path(), _filter_kind().alias("kind"))
        .collect()
    )
    value_paths = {entry.field_path: entry.value_path for entry in entries}
    kinds = {entry.field_path: entry.kind for entry in entries}
    if unknown_paths := [f.path for f in filters if f.path not in kinds]:
        logger.warning(
            "The search can match nothing, as the index %s lacks: %s",
            index_name,
            ", ".join(unknown_paths),
        )
    conditions = [
        (value_paths.get(f.path), f.read_as(kinds.get(f.path, "terms")))
        for f in filters
    ]
    return records.filter(_build_search_predicate(records, conditions))


def decode_filters(filters: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the field type, the corresponding filter ``kind`` and the decoded value to each saved filter."""
    return decode_filter_values(
        with_field_types(filters, mappings).withColumn("kind", _filter_kind())
    )


def _filter_kind() -> Column:
    return (
        F.when(is_numeric(), "number")
        .when(F.col("field_type") == "date", "range")
        .otherwise("terms")
    )


def _build_search_predicate(
    records: DataFrame, conditions: Iterable[tuple[str | None, Condition]]
) -> Column:
    """Combine the conditions with AND. A condition whose path is None or missing from the schema matches nothing."""
    predicates = (
        None if path is None else build_path_predicate(records.schema, path, condition)
        for path, condition in conditions
    )
    return all_of(
        F.lit(False) if predicate is None else predicate for predicate in predicates
    )
