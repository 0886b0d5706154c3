"""Reconcile booked trades against counterparty confirmations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.numbers import parse_exact_bigint, parse_exact_decimal
from recordflow.functions.times import parse_iso_date


def parse_confirmations(raw_df: DataFrame) -> DataFrame:
    """Parse the string columns of raw confirmations into the types of the trade schema.

    A number that its target type can't represent exactly becomes null, since it can't match any trade.
    """
    return raw_df.withColumns(
        {
            "trade_id": parse_exact_bigint(F.col("trade_id")),
            "quantity": parse_exact_bigint(F.col("quantity")),
            "price": parse_exact_decimal(F.col("price"), 12, 4),
            "settle_date": parse_iso_date(F.col("settle_date")),
        }
    )


def reconcile(feed_df: DataFrame, confirmations_df: DataFrame) -> DataFrame:
    """Compare each trade's quantity and price with its latest confirmation.

    ``status`` is matched, break, unconfirmed (only booked) or unknown_trade (only confirmed).
    """
    # Deduplicating on trade_id alone lets the join below reuse the same shuffle.
    trades_df = (
        feed_df.select("trade_id", "quantity", "price")
        .dropDuplicates(["trade_id"])
        .withColumn("booked", F.lit(True))
    )
    valid_confirmations_df = confirmations_df.filter("trade_id IS NOT NULL")
    latest_confirmations_df = valid_confirmations_df.groupBy("trade_id").agg(
        F.count("*").alias("confirmation_count"),
        F.max(F.struct("modified_at", "file_id", "row_no", "quantity", "price")).alias(
            "latest"
        ),
    )
    latest = F.col("latest")
    status = (
        F.when(latest.isNull(), "unconfirmed")
        .when(F.isnull("booked"), "unknown_trade")
        .when(
            (F.col("quantity") == latest["quantity"])
            & (F.col("price") == latest["price"]),
            "matched",
        )
        .otherwise("break")
    )
    return (
        trades_df.join(latest_confirmations_df, "trade_id", "full")
        .select(
            "trade_id",
            status.alias("status"),
            "confirmation_count",
            "latest.file_id",
            "latest.row_no",
        )
        .fillna({"confirmation_count": 0})
    )
