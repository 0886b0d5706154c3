"""Net trades into one delivery and one payment per counterparty, security, currency and settlement date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.columns import first_match, switch
from recordflow.operators.lookups import (
    TRADE_JOIN_KEY,
    deduplicate_trades,
    build_security_index,
    with_entity,
)

# Quantity sign for each side: a buy receives the security and a sell delivers it.
_SIDE_SIGNS = {"BUY": 1, "SELL": -1}


def validate_trades(feed_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Deduplicate trades and add ``entity_id`` and the first rejection ``reason`` (null if the trade can be netted)."""
    trades_df = deduplicate_trades(
        feed_df,
        *TRADE_JOIN_KEY,
        "counterparty",
        "currency",
        "settle_date",
        "side",
        "quantity",
        "price"
    )
    checks = {
        "NO_COUNTERPARTY": F.isnotnull("counterparty"),
        "NO_CURRENCY": F.isnotnull("currency"),
        "NO_SETTLE_DATE": F.isnotnull("settle_date"),
        "BAD_SIDE": F.col("side").isin(*_SIDE_SIGNS),
        "QUANTITY_NOT_POSITIVE": F.col("quantity") > 0,
        "PRICE_NOT_POSITIVE": F.col("price") > 0,
    }
    unresolved_case = (
        F.col("status") != "resolved",
        F.concat(F.lit("SECURITY_"), F.upper("status")),
    )
    reason = first_match(
        [
            unresolved_case,
            *((~check.eqNullSafe(True), code) for code, check in checks.items()),
        ]
    )
    return (
        with_entity(trades_df, build_security_index(lines_df))
        .withColumn("reason", reason)
        .drop("status")
    )


def compute_net_obligations(validated_df: DataFrame) -> DataFrame:
    """Net the valid trades using exact arithmetic. A positive ``net_quantity`` or ``net_cash`` is a receivable."""
    sign = switch(F.col("side"), _SIDE_SIGNS)
    quantity = F.col("quantity").cast("decimal(19, 0)")
    signed_quantity = (F.col("quantity") * sign).cast("decimal(19, 0)")
    return (
        validated_df.filter("reason IS NULL")
        .groupBy("counterparty", "entity_id", "currency", "settle_date")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum(signed_quantity).cast("bigint").alias("net_quantity"),
            F.sum(-signed_quantity * F.col("price"))
            .cast("decimal(38, 4)")
            .alias("net_cash"),
            F.sum(quantity * F.col("price")).cast("decimal(38, 4)").alias("gross_cash"),
        )
    )
