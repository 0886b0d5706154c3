"""Reports on the trade feed. Trades are aggregated before any join to avoid skew from heavily traded securities."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import is_not_blank
from recordflow.operators.lookups import (
    SCHEME_COLUMNS,
    TRADE_JOIN_KEY,
    deduplicate_trades,
    rename_to_trade_key,
    build_security_index,
    with_market,
)
from recordflow.operators.records import ALT_SCHEMES, explode_identifiers

# 2^14 registers give a standard error of about 0.8% in 16 KB, and small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 14


def find_unresolved_identifiers(
    feed: DataFrame, lines: DataFrame, sheets: DataFrame
) -> DataFrame:
    """Return the feed's IDs that are ambiguous, retired (only in superseded rows of ``sheets``) or unknown."""
    trades = deduplicate_trades(
        _filter_valid_security_refs(feed), *TRADE_JOIN_KEY, "received_at"
    )
    usage = trades.groupBy(*TRADE_JOIN_KEY).agg(
        F.count("*").alias("trade_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    known_ids = (
        explode_identifiers(sheets, SCHEME_COLUMNS)
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    cause = (
        F.when(F.col("entity_count") > 1, "ambiguous")
        .when(F.col("listed"), "retired")
        .otherwise("unknown")
    )
    return (
        usage.join(
            rename_to_trade_key(build_security_index(lines)), TRADE_JOIN_KEY, "left"
        )
        .filter("entity_id IS NULL")
        .join(rename_to_trade_key(known_ids), TRADE_JOIN_KEY, "left")
        .select(
            "id_scheme",
            "instrument_ref",
            cause.alias("cause"),
            "trade_count",
            "first_received",
            "last_received",
        )
    )


def compute_market_turnover(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute daily trade counts, distinct entity counts and exact signed turnover per market and trade currency."""
    eligible_trades = feed.filter(
        F.col("id_scheme").isin(*ALT_SCHEMES) & F.isnotnull("traded_at")
    )
    trade_date = F.to_date("traded_at").alias("trade_date")
    trades = deduplicate_trades(
        eligible_trades, *TRADE_JOIN_KEY, trade_date, "currency", "quantity", "price"
    )
    daily_totals = trades.groupBy(*TRADE_JOIN_KEY, "trade_date", "currency").agg(
        F.count("*").alias("trades"),
        F.sum(F.col("quantity") * F.col("price")).alias("amount"),
    )
    resolved = with_market(daily_totals, lines).filter("entity_id IS NOT NULL")
    return resolved.groupBy("trade_date", "market_code", "currency").agg(
        F.sum("trades").alias("trade_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38, 4)").alias("turnover"),
    )


def get_last_trading_day(feed: DataFrame) -> date | None:
    """Return the date of the feed's latest trade, capping each ``traded_at`` at its ``received_at``."""
    return (
        feed.filter("traded_at IS NOT NULL")
        .agg(F.to_date(F.max(F.least("traded_at", "received_at"))))
        .first()[0]
    )


def is_overdue(as_of: date | None) -> Column:
    """Flag trades due before ``as_of`` that have no settlement outcome. Other trades without an outcome are open."""
    return F.isnull("settle_failed") & (F.col("settle_date") < F.lit(as_of)).eqNullSafe(
        True
    )


def summarize_settlement_fails(feed: DataFrame, as_of: date | None = None) -> DataFrame:
    """Count total, open, overdue and failed trades per settlement month, counterparty and currency.

    ``as_of`` defaults to ``get_last_trading_day(feed)``. ``fail_rate`` counts only known outcomes, and
    ``failed_value`` sums the absolute values of the failed trades.
    """
    overdue = is_overdue(as_of or get_last_trading_day(feed))
    month = F.trunc("settle_date", "month").alias("settle_month")
    columns = (
        month,
        "counterparty",
        "currency",
        "quantity",
        "price",
        "settle_date",
        "settle_failed",
    )
    trades = deduplicate_trades(feed.filter("settle_date IS NOT NULL"), *columns)
    failed = F.col("settle_failed")
    failed_value = F.sum(F.when(failed, F.abs(F.col("quantity") * F.col("price"))))
    return trades.groupBy("settle_month", "counterparty", "currency").agg(
        F.count("*").alias("trade_count"),
        F.count_if(failed.isNull() & ~overdue).alias("open_count"),
        F.count_if(overdue).alias("overdue_count"),
        F.count_if(failed).alias("fail_count"),
        F.try_divide(F.count_if(failed), F.count(failed)).alias("fail_rate"),
        F.coalesce(failed_value, F.lit(0)).cast("decimal(38, 4)").alias("failed_value"),
    )


def estimate_distinct_lookup_keys(feed: DataFrame) -> DataFrame:
    """Count lookups and estimate distinct keys per scheme for each day, each month and overall (``all``).

    HyperLogLog sketches are built per day and scheme, then merged for the longer periods.
    """
    lookups = _filter_valid_security_refs(feed).withColumn(
        "day", F.to_date("received_at")
    )
    daily_sketches = lookups.groupBy("day", "id_scheme").agg(
        F.count("*").alias("lookups"),
        F.hll_sketch_agg("instrument_ref", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    day = F.col("day").cast("string")
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array(day, day.substr(1, 7), F.lit("all")))
    )
    return period_sketches.groupBy("period", "id_scheme").agg(
        F.sum("lookups").alias("lookup_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
    )


def _filter_valid_security_refs(feed: DataFrame) -> DataFrame:
    return feed.filter(
        F.col("id_scheme").isin(*SCHEME_COLUMNS) & is_not_blank(F.col("instrument_ref"))
    )
