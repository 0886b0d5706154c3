"""Queries that enrich, report on and reconcile trades and positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.jobs.clearing import clear_trades
from recordflow.jobs.line_cache import enrich_from_cache
from recordflow.operators import lookups, trade_reports
from recordflow.operators.netting import compute_net_obligations, validate_trades
from recordflow.operators.positions import (
    parse_closing_prices,
    parse_positions,
    mark_to_market,
)
from recordflow.operators.rates import compute_funding_requirements
from recordflow.operators.reconciliation import reconcile, parse_confirmations
from recordflow.operators.records import (
    ALT_SCHEMES,
    ID_LIST_COLUMNS,
    build_canonical_records,
    reverse_pointers,
    with_comma_separated_ids,
)
from recordflow.plans.feeds import read_valid_rows
from recordflow.plans.instruments import trading_lines
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import materialize, new_folder_path


def lookup_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the canonical record for each trade that references its security by primary ID."""
    records = with_comma_separated_ids(
        build_canonical_records(trading_lines(spark, data_dir))
    )
    enriched = lookups.with_record(
        _read_trades_by_scheme(spark, data_dir, "entity"), records
    )
    return enriched.select(
        "trade_id", "instrument_ref", "found", "isin", "cusip", *ID_LIST_COLUMNS
    )


def lookup_by_alt_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entity and canonical record for each trade that uses an alternate ID."""
    required_columns = ("entity_id", "row_no", "isin", "cusip", "sedol", *ALT_SCHEMES)
    lines = materialize(trading_lines(spark, data_dir).select(*required_columns))
    records = with_comma_separated_ids(build_canonical_records(lines))
    enriched = lookups.with_entity(
        _read_trades_by_scheme(spark, data_dir, *ALT_SCHEMES),
        reverse_pointers(lines),
        records,
    )
    return enriched.select(
        "trade_id",
        "id_scheme",
        "instrument_ref",
        "status",
        "entity_id",
        "isin",
        "cusip",
        "sedols",
    )


def lookup_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the listing, including its ID in the other scheme, for each trade that uses an alternate ID."""
    enriched = lookups.with_listing(
        _read_trades_by_scheme(spark, data_dir, *ALT_SCHEMES),
        trading_lines(spark, data_dir),
    )
    return enriched.select("trade_id", "listing.*").withColumn(
        "line_ids", F.array_join("line_ids", ",")
    )


def enrich_feed_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich ``alt_a`` trades from the cache, writing one row per trade and cached trading line."""
    cache = read_input(spark, data_dir, "cache_hashes")
    enriched = enrich_from_cache(
        _read_trade_feed(spark, data_dir),
        cache,
        new_folder_path(spark, "enriched-trades"),
    )
    return enriched.select(
        "trade_id",
        "instrument_ref",
        "cache_key",
        "entity_id",
        "alt_b",
        "market",
        "line_id",
        "currency",
    )


def enrich_trading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ``alt_a`` trade to every current trading line of its listing, bypassing the cache."""
    expanded = lookups.expand_to_lines(
        _read_trade_feed(spark, data_dir), trading_lines(spark, data_dir)
    )
    return expanded.select(
        "trade_id",
        "instrument_ref",
        "entity_id",
        "line_id",
        "alt_b",
        "market",
        "currency",
    )


def unresolved_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed IDs that do not resolve to exactly one entity, with the reason and affected trade count."""
    sheets = read_input(spark, data_dir, "instrument_sheet")
    return trade_reports.find_unresolved_identifiers(
        _read_trade_feed(spark, data_dir), trading_lines(spark, data_dir), sheets
    )


def market_turnover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trade counts and turnover per market and currency."""
    return trade_reports.compute_market_turnover(
        _read_trade_feed(spark, data_dir), trading_lines(spark, data_dir)
    )


def approx_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct lookup key count per day, per month and overall, for cache sizing."""
    return trade_reports.estimate_distinct_lookup_keys(
        _read_trade_feed(spark, data_dir)
    )


def reconcile_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked trades against received confirmations, returning matches, breaks and unmatched items."""
    return reconcile(_read_trade_feed(spark, data_dir), confirmations(spark, data_dir))


def net_settlement_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net deliveries and payments per counterparty, security, currency and day, quarantining invalid trades."""
    return clear_trades(
        _read_trade_feed(spark, data_dir),
        trading_lines(spark, data_dir),
        new_folder_path(spark, "clearing"),
    )


def settlement_funding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payables and receivables per counterparty, converting all currencies to the reporting currency."""
    obligations = compute_net_obligations(
        validate_trades(
            _read_trade_feed(spark, data_dir), trading_lines(spark, data_dir)
        )
    )
    return compute_funding_requirements(
        obligations, read_input(spark, data_dir, "exchange_rates")
    )


def settlement_fails_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and value of settlement fails per counterparty and month."""
    return trade_reports.summarize_settlement_fails(_read_trade_feed(spark, data_dir))


def value_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each reported position to market using the price feed's latest closing price as of its business date."""
    positions = parse_positions(
        read_valid_rows(spark, data_dir, "positions", "business_date")
    )
    positions = materialize(
        positions.select(
            "file_id", "row_no", "business_date", "account", "alt_a", "quantity"
        )
    )
    prices = parse_closing_prices(
        read_valid_rows(spark, data_dir, "prices", "modified_at")
    )
    return mark_to_market(
        positions, prices, materialize(trading_lines(spark, data_dir))
    )


def confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of accepted confirmation files, cast to the trade column types."""
    return parse_confirmations(
        read_valid_rows(spark, data_dir, "confirmations", "modified_at")
    )


def _read_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "trade_feed")


def _read_trades_by_scheme(
    spark: SparkSession, data_dir: str, *schemes: str
) -> DataFrame:
    return lookups.deduplicate_trades(
        _read_trade_feed(spark, data_dir).filter(F.col("id_scheme").isin(*schemes)),
        *lookups.TRADE_JOIN_KEY
    )
