"""Tests for reconciliation, valuation and reports using small synthetic datasets."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from recordflow.jobs.clearing import clear_trades
from recordflow.operators import lookups, trade_reports
from recordflow.operators.positions import parse_closing_prices, mark_to_market
from recordflow.operators.rates import compute_funding_requirements
from recordflow.operators.reconciliation import reconcile, parse_confirmations
from recordflow.operators.sheets import current_lines
from recordflow.sources.workspace import materialize
from tests.helpers import from_epoch_millis, collect_sorted_rows, make_sheets, table

FILE_ROW_SCHEMA = "file_id bigint, row_no bigint, modified_at timestamp_ntz"


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("E1", None, "a1", "b1", "L1"),
        ("E1", None, "a1", "b1", "L2"),
        ("E1", None, "shared", "b2", "L3"),
    ]
    return materialize(
        current_lines(
            make_sheets(spark, {1: [*rows, ("E2", None, "shared", "b3", "L4")]})
        )
    )


def make_trade(trade_id, **columns):
    return {"trade_id": trade_id, "received_at": datetime(2025, 1, 1), **columns}


def test_reconcile_requires_exact_match_with_latest_confirmation(spark):
    terms = {"quantity": 5, "price": Decimal("31.57")}
    feed = table(
        spark,
        "trade_feed",
        [
            *(make_trade(trade_id, **terms) for trade_id in (1, 1, 2, 3)),
            make_trade(4, quantity=5),
        ],
    )
    schema = f"{FILE_ROW_SCHEMA}, trade_id string, quantity string, price string, settle_date string"
    confirmation_rows = [
        (9, 1, from_epoch_millis(1), "1", "6", "31.57"),
        (8, 1, from_epoch_millis(2), "001", "5", "31.570000"),
        (8, 2, from_epoch_millis(2), "2", "5", "31.57001"),
        (8, 3, from_epoch_millis(2), "4", "5", ""),
        (8, 4, from_epoch_millis(2), "5", "5", "1"),
        (8, 5, from_epoch_millis(2), " ", "5", "31.57"),
    ]
    result = reconcile(
        feed, parse_confirmations(table(spark, schema, confirmation_rows))
    )
    assert collect_sorted_rows(result, "trade_id", "status", "confirmation_count") == [
        (1, "matched", 2),
        (2, "break", 1),
        (3, "unconfirmed", 0),
        (4, "break", 1),
        (5, "unknown_trade", 1),
    ]


def test_positions_use_latest_price_as_of_business_date(spark, lines):
    schema = f"{FILE_ROW_SCHEMA}, alt_b string, price_date string, close_price string, currency string"
    price_rows = [
        (1, 1, from_epoch_millis(1), "b1", "2025-01-02", "10", "XKA"),
        (2, 1, from_epoch_millis(2), "b1", "2025-01-02", "11", "XKA"),
        (2, 2, from_epoch_millis(2), "b1", "2025-01-03", "9" * 30, "XKA"),
        (2, 3, from_epoch_millis(2), "b1", "2025-01-05", "7", "XKA"),
        (2, 4, from_epoch_millis(2), "b2", "2025-01-01", "1", "XKA"),
    ]
    holdings = [
        ("a1", 1),
        ("a1", 2),
        ("a1", 4),
        ("a1", 4),
        ("a1", 9),
        ("shared", 9),
        (None, 9),
    ]
    position_rows = [(alt_a, date(2025, 1, day), -2) for alt_a, day in holdings]
    positions = table(
        spark, "alt_a string, business_date date, quantity bigint", position_rows
    )
    valuations = mark_to_market(
        positions, parse_closing_prices(table(spark, schema, price_rows)), lines
    )
    assert collect_sorted_rows(
        valuations, "alt_a", "day(business_date)", "status", "value"
    ) == [
        (None, 9, "unresolved", None),
        ("a1", 1, "no_price", None),
        ("a1", 2, "priced", -22),
        ("a1", 4, "priced", -22),
        ("a1", 4, "priced", -22),
        ("a1", 9, "priced", -14),
        ("shared", 9, "unresolved", None),
    ]


def test_expand_to_lines_deduplicates_and_keeps_unmatched_trades(spark, lines):
    refs = ["a1", "a1 ", None]
    feed = [
        make_trade(trade_id, id_scheme="alt_a", instrument_ref=ref)
        for trade_id, ref in enumerate(refs)
    ] * 2 + [make_trade(9)]
    expanded = lookups.expand_to_lines(table(spark, "trade_feed", feed), lines)
    assert collect_sorted_rows(expanded, "trade_id", "line_id") == [
        (0, "L1"),
        (0, "L2"),
        (1, None),
        (2, None),
    ]


def test_turnover_preserves_sign_and_counts_unpriced_trades(spark, lines):
    defaults = {
        "id_scheme": "alt_a",
        "instrument_ref": "a1",
        "traded_at": datetime(2025, 1, 1, 23, 59),
    }
    feed = [
        make_trade(1, **defaults, quantity=-3, price=Decimal("0.1")),
        make_trade(
            2, **defaults | {"id_scheme": "alt_b", "instrument_ref": "b3"}, quantity=1
        ),
        make_trade(
            3, **defaults | {"instrument_ref": "shared"}, quantity=1, price=Decimal(1)
        ),
        make_trade(4, **defaults, currency="XKA"),
    ]
    report = trade_reports.compute_market_turnover(
        table(spark, "trade_feed", feed * 2), lines
    )
    assert collect_sorted_rows(
        report, "currency", "trade_count", "entity_count", "turnover"
    ) == [
        (None, 2, 2, Decimal("-0.3")),
        ("XKA", 1, 1, 0),
    ]


def test_fail_rate_excludes_open_trades(spark):
    defaults = {"settle_date": date(2025, 1, 31), "quantity": -2, "price": Decimal(3)}
    feed = [
        make_trade(trade_id, **defaults, settle_failed=failed)
        for trade_id, failed in enumerate([True, False, None])
    ]
    feed += [
        make_trade(3, **defaults, counterparty="new"),
        make_trade(4, settle_failed=True),
    ]
    for as_of, pending_counts in (
        (date(2025, 1, 31), (1, 0)),
        (date(2025, 2, 1), (0, 1)),
    ):
        assert collect_sorted_rows(
            trade_reports.summarize_settlement_fails(
                table(spark, "trade_feed", feed * 2), as_of
            )
        ) == [
            (date(2025, 1, 1), None, None, 3, *pending_counts, 1, 0.5, 6),
            (date(2025, 1, 1), "new", None, 1, *pending_counts, 0, None, 0),
        ]


def test_every_trade_is_netted_or_quarantined(spark, lines, tmp_path):
    defaults = {
        "id_scheme": "alt_a",
        "instrument_ref": "a1",
        "counterparty": "c",
        "currency": "XKA",
        "side": "BUY",
    }
    defaults |= {
        "settle_date": date(2025, 1, 3),
        "quantity": 10,
        "price": Decimal("0.0001"),
    }
    invalid_cases = {
        "SECURITY_AMBIGUOUS": {"instrument_ref": "shared"},
        "SECURITY_BAD_SCHEME": {"id_scheme": None},
        "NO_SETTLE_DATE": {"settle_date": None},
        "BAD_SIDE": {"side": "buy"},
        "QUANTITY_NOT_POSITIVE": {"quantity": 0},
        "PRICE_NOT_POSITIVE": {"price": None},
    }
    sell_overrides = {
        "id_scheme": "entity",
        "instrument_ref": "E1",
        "side": "SELL",
        "price": Decimal(2),
    }
    feed = [
        make_trade(trade_id, **defaults | overrides)
        for trade_id, overrides in enumerate(
            [*invalid_cases.values(), {}, sell_overrides]
        )
    ]
    netted = clear_trades(table(spark, "trade_feed", feed * 2), lines, str(tmp_path))
    assert collect_sorted_rows(netted) == [
        ("c", "E1", "XKA", date(2025, 1, 3), 2, 0, Decimal("19.999"), Decimal("20.001"))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/set_aside"), "trade_id", "reason"
    ) == list(enumerate(invalid_cases))


def test_cash_is_converted_at_latest_valid_rate_unless_stale(spark):
    quote_rows = [
        ("XKA", 1, "1"),
        ("XKB", 1, "2"),
        ("XKB", 1, "2"),
        ("XKB", 2, "0"),
        ("XKB", 4, "0.5"),
    ]
    obligation_rows = [
        ("XKA", 3, 7),
        ("XKB", 3, -10),
        ("XKB", 3, 4),
        ("XKB", 6, 8),
        ("XKB", 7, 8),
        ("XKC", 6, 1),
    ]
    quotes = table(
        spark,
        "exchange_rates",
        [
            (currency, date(2025, 1, day), Decimal(rate))
            for currency, day, rate in quote_rows
        ],
    )
    schema = (
        "counterparty string, currency string, settle_date date, net_cash decimal(38,4)"
    )
    obligations = table(
        spark,
        schema,
        [
            ("c", currency, date(2025, 1, day), Decimal(cash))
            for currency, day, cash in obligation_rows
        ],
    )
    columns = (
        "day(settle_date)",
        "currencies",
        "unconverted_currencies",
        "to_pay",
        "to_receive",
    )
    expected = [(3, 2, 0, 12, 7), (6, 2, 1, 0, 4), (7, 1, 1, 0, 0)]
    assert (
        collect_sorted_rows(
            compute_funding_requirements(obligations, quotes, max_age_days=2), *columns
        )
        == expected
    )
