"""Export the output of ``build_full_records`` to downstream systems as JSON documents or key-value cache hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.cache import unpivot_hashes
from recordflow.operators.records import (
    ALT_SCHEMES,
    OTHER_SCHEME,
    with_comma_separated_ids,
)

# Fields of an exported record, in output order.
_EXPORT_FIELDS = (
    "isin",
    "cusip",
    "sedol",
    "alt_a_ids",
    "alt_b_ids",
    "alt_a_market_map",
    "alt_b_market_map",
)


def to_json_documents(records: DataFrame) -> DataFrame:
    """Serialize each record to a compact JSON ``document`` keyed by ``entity_id``, omitting null fields."""
    market_maps = {
        f"{scheme}_market_map": _market_map(scheme) for scheme in ALT_SCHEMES
    }
    export_df = records.withColumns(market_maps).withColumnRenamed("sedols", "sedol")
    return export_df.select(
        "entity_id", _to_compact_json(F.struct(*_EXPORT_FIELDS)).alias("document")
    )


def to_hash_rows(records: DataFrame) -> DataFrame:
    """Unpivot records to one row per non-null cache hash field, with arrays comma-separated and maps as JSON."""
    market_maps = {
        f"{scheme}_market_map": _to_compact_json(_market_map(scheme))
        for scheme in ALT_SCHEMES
    }
    export_df = (
        with_comma_separated_ids(records)
        .withColumns(market_maps)
        .withColumnRenamed("sedols", "sedol")
    )
    return unpivot_hashes(
        export_df.select(
            F.concat(F.lit("entity:"), "entity_id").alias("cache_key"), *_EXPORT_FIELDS
        )
    )


def _market_map(scheme: str) -> Column:
    """Return a scheme's listing map with the field names that downstream consumers expect."""

    def to_export_struct(_alt_id: Column, listing: Column) -> Column:
        return F.struct(
            listing["other_id"].alias(OTHER_SCHEME[scheme]),
            listing["market"].alias("market"),
            listing["market_code"].alias("code"),
            listing["market_id"].alias("id"),
            listing["currency"].alias("currency"),
            listing["line_ids"].alias("trading_line_ids"),
        )

    return F.transform_values(f"{scheme}_listings", to_export_struct)


def _to_compact_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
