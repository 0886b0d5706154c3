"""Parse account positions and closing prices, and mark the positions to market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.times import parse_iso_date
from recordflow.operators.keyed import last_per_key, join_lookup
from recordflow.operators.lookups import with_listing


def parse_positions(raw_df: DataFrame) -> DataFrame:
    """Cast the numeric position columns from strings. Values that are blank or overflow their type become null."""
    return raw_df.withColumns(
        {
            "quantity": F.col("quantity").try_cast("bigint"),
            "market_value": F.col("market_value").try_cast("decimal(18, 2)"),
        }
    )


def with_trade_join_key(positions_df: DataFrame) -> DataFrame:
    """Add the trade join key columns so that positions can use the same lookups as trades."""
    return positions_df.withColumns(
        {"id_scheme": F.lit("alt_a"), "instrument_ref": F.col("alt_a")}
    )


def parse_closing_prices(raw_df: DataFrame) -> DataFrame:
    """Parse raw price rows and keep one valid price per listing and date. Later files override earlier ones."""
    parsed_df = raw_df.withColumns(
        {
            "price_date": parse_iso_date(F.col("price_date")),
            "close_price": F.col("close_price").try_cast("decimal(18, 4)"),
        }
    )
    valid_df = parsed_df.dropna(subset=["price_date", "close_price"])
    return last_per_key(
        valid_df, ["alt_b", "price_date"], ["modified_at", "file_id", "row_no"]
    )


def mark_to_market(
    positions_df: DataFrame, prices_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Value each position at its listing's latest closing price on or before its ``business_date``.

    Positions identify listings by ``alt_a`` and prices by ``alt_b``, so ``lines_df`` maps between them. Adds
    ``price_date``, ``close_price``, ``price_currency``, ``value`` and a ``status``: priced, no_price or unresolved.
    """
    enriched_df = with_listing(with_trade_join_key(positions_df), lines_df).withColumn(
        "alt_b", F.col("listing.other_id")
    )
    priced_df = join_lookup(
        enriched_df, _prices_as_of(enriched_df, prices_df), ["alt_b", "business_date"]
    )
    status = (
        F.when(F.isnull("alt_b"), "unresolved")
        .when(F.isnull("close"), "no_price")
        .otherwise("priced")
    )
    value = F.col("quantity") * F.col("close.close_price")
    return priced_df.select(
        *positions_df.columns, status.alias("status"), "close.*", value.alias("value")
    )


def _prices_as_of(positions_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the as-of ``close`` for each listing and business date in ``positions_df``.

    Lookup dates and price dates are unioned and forward-filled to avoid a range join. Each listing has at most two
    rows per calendar day, regardless of how many positions it has.
    """
    close = F.struct(
        "price_date", "close_price", F.col("currency").alias("price_currency")
    )
    closes_df = prices_df.select(
        "alt_b", F.col("price_date").alias("day"), close.alias("close")
    )
    lookup_dates_df = (
        positions_df.select("alt_b", "business_date")
        .distinct()
        .withColumn("day", F.col("business_date"))
    )
    timeline_df = closes_df.unionByName(lookup_dates_df, allowMissingColumns=True)
    latest_close = F.max("close").over(Window.partitionBy("alt_b").orderBy("day"))
    return (
        timeline_df.withColumn("close", latest_close)
        .filter("business_date IS NOT NULL")
        .drop("day")
    )
