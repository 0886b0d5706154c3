"""Model tests using held-out trades and small synthetic datasets with known results."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.models import matching
from recordflow.models.fails import train_fail_model, with_fail_probability
from recordflow.models.matching import MATCH_FIELDS, match_confirmations
from recordflow.models.risk import settlement_risk
from recordflow.models.volume import forecast_volume
from recordflow.operators.sheets import current_lines
from recordflow.plans import trades
from recordflow.session import spark_settings
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import materialize
from tests.helpers import get_data_dir, collect_sorted_rows, make_sheets, table

CONFIRMATIONS_SCHEMA = """file_id bigint, row_no bigint, trade_id bigint, instrument_ref string, side string, quantity bigint,
    price decimal(12,4), settle_date date"""


def make_duplicated_trade_feed(spark, rows):
    """Build a trade feed that contains each trade twice."""
    rows_with_ids = [
        {"trade_id": trade_id, "received_at": datetime(2025, 1, 1), **row}
        for trade_id, row in enumerate(rows)
    ]
    return table(spark, "trade_feed", rows_with_ids * 2)


def money(amount):
    return Decimal(f"{amount:.4f}")


def roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def log_loss(probabilities, labels):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.fixture(scope="module")
def lines(spark):
    return current_lines(make_sheets(spark, {1: [("E1", None, "a1", "b1", "L1")]}))


@pytest.mark.parametrize("outcome", [None, False])
def test_fail_model_returns_probabilities_when_a_class_is_missing(spark, outcome):
    feed = make_duplicated_trade_feed(
        spark, [{"settle_failed": outcome, "quantity": -(2**63)}, {}]
    )
    assert all(
        0 < p < 1
        for (p,) in collect_sorted_rows(
            with_fail_probability(feed, train_fail_model(feed)), "fail_probability"
        )
    )


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark):
    monday = datetime(2025, 1, 6)
    days = [
        monday + timedelta(days=day)
        for day in range(56)
        for _ in range(10 if day % 7 < 5 else 0)
    ]
    future_trades = [
        {"currency": currency, "traded_at": monday + timedelta(days=56)}
        for currency in ["XKA"] * 90 + ["NEW"]
    ]
    feed = make_duplicated_trade_feed(
        spark,
        [{"currency": "XKA", "traded_at": day} for day in days] + future_trades + [{}],
    )
    forecast = collect_sorted_rows(
        forecast_volume(feed, date(2025, 3, 2), 7),
        "trade_date",
        "actual_count",
        "forecast_count",
    )
    assert [row[1] for row in forecast] == [90, 0, 0, 0, 0, 0, 0]
    assert [row[2] for row in forecast] == pytest.approx([10, 10, 10, 10, 10, 0, 0])


def test_forecast_carries_forward_single_day_of_history(spark):
    feed = make_duplicated_trade_feed(
        spark, [{"currency": "XKA", "traded_at": datetime(2025, 3, 2)}] * 3
    )
    assert collect_sorted_rows(
        forecast_volume(feed, date(2025, 3, 2), 2), "forecast_count"
    ) == [(3.0,), (3.0,)]
    assert forecast_volume(feed, date(2025, 1, 1), 2).collect() == []


def test_finds_match_with_rare_agreement_pattern(spark):
    terms = [
        (f"ref{trade_id}", "BUY", 100 + trade_id, money(trade_id), date(2025, 1, 1))
        for trade_id in range(401)
    ]
    feed = make_duplicated_trade_feed(
        spark, [dict(zip(MATCH_FIELDS, values)) for values in terms]
    )
    rows = [(0, trade_id, trade_id, *terms[trade_id]) for trade_id in range(399)]
    rows += [
        (
            1,
            trade_id,
            reported_id,
            *terms[trade_id][:2],
            1,
            money(-1),
            terms[trade_id][4],
        )
        for trade_id, reported_id in ((399, 399), (400, -1))
    ]
    matches = match_confirmations(feed, table(spark, CONFIRMATIONS_SCHEMA, rows))
    assert collect_sorted_rows(matches, "trade_id", "differing_fields") == [
        (400, "quantity,price")
    ]


def test_recovers_held_out_trade_ids(spark):
    data_dir = get_data_dir("sf0.01")
    feed = read_input(spark, data_dir, "trade_feed")
    labeled = materialize(
        trades.confirmations(spark, data_dir).join(feed, "trade_id", "left_semi")
    )
    is_held_out = F.expr("pmod(xxhash64(trade_id), 4) = 0")
    expected_ids = {
        (row.file_id, row.row_no): row.trade_id
        for row in labeled.filter(is_held_out).collect()
    }
    matches = match_confirmations(
        feed, labeled.withColumn("trade_id", F.when(~is_held_out, F.col("trade_id")))
    ).collect()
    is_correct = [
        row.trade_id == expected_ids[row.file_id, row.row_no]
        for row in matches
        if row.status == "matched"
    ]
    assert len(matches) == len(expected_ids) > 100
    assert sum(is_correct) >= 0.99 * len(is_correct) and sum(is_correct) >= 0.9 * len(
        expected_ids
    )


def test_uncertain_matches_go_to_review_and_unrelated_rows_stay_unmatched(spark):
    def make_terms(trade_id):
        return (
            f"ref{trade_id}",
            "BUY",
            100 + trade_id,
            money(trade_id),
            date(2025, 1, 1) + timedelta(days=trade_id),
        )

    fields = ("instrument_ref", "side", "quantity", "price", "settle_date")
    feed = make_duplicated_trade_feed(
        spark,
        [dict(zip(fields, make_terms(min(trade_id, 60)))) for trade_id in range(360)]
        + [{}],
    )
    rows = [(0, trade_id, trade_id, *make_terms(trade_id)) for trade_id in range(50)]
    rows += [
        (1, 1, None, *make_terms(51)),
        (1, 2, 999, "typo", *make_terms(52)[1:]),
        (1, 3, None, *make_terms(60)),
    ]
    rows += [(1, 4, None, *make_terms(70)), (1, 5)]
    matches = match_confirmations(feed, table(spark, CONFIRMATIONS_SCHEMA, rows))
    assert collect_sorted_rows(
        matches, "row_no", "status", "trade_id", "equal_candidates", "differing_fields"
    ) == [
        (1, "matched", 51, 1, ""),
        (2, "review", 52, 1, "instrument_ref"),
        (3, "review", 60, 300, ""),
        (4, "unmatched", None, None, None),
        (5, "unmatched", None, None, None),
    ]
    assert matches.filter("row_no = 3").first().confidence == pytest.approx(
        1 / 300, rel=0.01
    )


def test_trades_are_not_shuffled_once_per_pattern(spark, monkeypatch, capsys):
    def make_terms(trade_id):
        return (
            f"ref{trade_id}",
            ("BUY", "SELL")[trade_id % 2],
            100 + trade_id % 3,
            money(trade_id),
            date(2025, 1, 1 + trade_id % 5),
        )

    def make_terms_for_pattern(pattern):
        return (
            make_terms(pattern if pattern >> index & 1 else pattern + 1)[index]
            for index in range(len(MATCH_FIELDS))
        )

    def explain_and_get_writer(df):
        df.collect()
        df.explain("formatted")
        return original_get_writer(df)

    num_trades = 3000
    feed = make_duplicated_trade_feed(
        spark,
        [
            dict(zip(MATCH_FIELDS, make_terms(trade_id)))
            for trade_id in range(num_trades)
        ],
    )
    rows = [
        (0, pattern, pattern, *make_terms_for_pattern(pattern)) for pattern in range(32)
    ] + [(1, 1, None, *make_terms(99))]
    original_get_writer = type(feed).write.fget
    monkeypatch.setattr(type(feed), "write", property(explain_and_get_writer))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches = materialize(
            match_confirmations(feed, table(spark, CONFIRMATIONS_SCHEMA, rows))
        )
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert collect_sorted_rows(matches, "trade_id", "differing_fields") == [(99, "")]
    assert num_trades < sum(map(float, shuffle_row_counts)) < 10 * num_trades


def test_trades_with_identical_terms_are_aggregated_before_pattern_counting(
    spark, monkeypatch
):
    for module in ("operators.keyed", "models.matching"):
        monkeypatch.setattr(f"recordflow.{module}.SLICE_ROWS", 100)
    expanded_dfs = []
    original_by_pattern = matching._by_pattern
    monkeypatch.setattr(
        matching,
        "_by_pattern",
        lambda *args: expanded_dfs.append(original_by_pattern(*args))
        or expanded_dfs[-1],
    )

    num_trades = 1000
    terms = ("ref", "BUY", 100, money(50), date(2025, 1, 1))
    feed = make_duplicated_trade_feed(
        spark, [dict(zip(MATCH_FIELDS, terms))] * num_trades
    )
    matches = match_confirmations(
        feed,
        table(spark, CONFIRMATIONS_SCHEMA, [(0, 1, 0, *terms), (1, 1, None, *terms)]),
    )
    assert collect_sorted_rows(matches, "status", "trade_id") == [("review", 0)]
    assert 0 < sum(df.count() for df in expanded_dfs) < num_trades / 10


@pytest.mark.parametrize("slice_rows", [4, 10_000])
def test_matches_equal_brute_force_pairwise_comparison(spark, monkeypatch, slice_rows):
    for module in ("operators.keyed", "models.matching"):
        monkeypatch.setattr(f"recordflow.{module}.SLICE_ROWS", slice_rows)
    rng = random.Random(8)

    def make_random_terms():
        ref = rng.choice(["common", f"ref{rng.randrange(30)}"])
        price = money(rng.choice([100, rng.randrange(30)]))
        values = (
            ref,
            rng.choice(["BUY", "SELL"]),
            rng.randrange(4),
            price,
            date(2025, 1, rng.randint(1, 3)),
        )
        return [value if rng.random() < 0.9 else None for value in values]

    def add_noise(values):
        return [
            value if rng.random() < 0.7 else replacement
            for value, replacement in zip(values, make_random_terms())
        ]

    def get_agreement_pattern(left, right):
        return sum(
            1 << index
            for index, value in enumerate(left)
            if value is not None and value == right[index]
        )

    booked_trades = [make_random_terms() for _ in range(200)]
    labeled = [
        (trade_id, add_noise(booked_trades[trade_id]))
        for trade_id in rng.choices(range(200), k=120)
    ]
    unlabeled = [add_noise(rng.choice(booked_trades)) for _ in range(60)]
    rows = [
        (0, row_no, trade_id, *values)
        for row_no, (trade_id, values) in enumerate(labeled)
    ]
    rows += [(1, row_no, None, *values) for row_no, values in enumerate(unlabeled)]
    feed = make_duplicated_trade_feed(
        spark, [dict(zip(MATCH_FIELDS, values)) for values in booked_trades]
    )
    matches = (
        match_confirmations(feed, table(spark, CONFIRMATIONS_SCHEMA, rows))
        .orderBy("row_no")
        .collect()
    )

    confirmed_ids = {trade_id for trade_id, _ in labeled}
    match_counts = Counter(
        get_agreement_pattern(values, booked_trades[trade_id])
        for trade_id, values in labeled
    )
    non_match_counts = (
        Counter(
            get_agreement_pattern(values, trade)
            for _, values in labeled
            for trade in booked_trades
        )
        - match_counts
    )
    duplicate_rate = (len(labeled) - len(confirmed_ids) + 0.5) / (len(labeled) + 1)
    priors = {
        True: duplicate_rate / len(confirmed_ids),
        False: (1 - duplicate_rate) / (len(booked_trades) - len(confirmed_ids)),
    }
    for row, values in zip(matches, unlabeled, strict=True):
        observed_patterns, candidate_groups = [
            get_agreement_pattern(values, trade) for trade in booked_trades
        ], []
        for pattern in {15, 23, 27, 29, 30, 31, *match_counts} - {0}:
            num_non_matches = sum(
                count
                for observed, count in non_match_counts.items()
                if observed & pattern == pattern
            )
            likelihood_ratio = (match_counts[pattern] + 0.5) / (
                (num_non_matches + 0.5) / len(booked_trades)
            )
            candidate_ids = {
                trade_id
                for trade_id, observed in enumerate(observed_patterns)
                if observed & pattern == pattern
            }
            for is_confirmed, trade_ids in (
                (True, candidate_ids & confirmed_ids),
                (False, candidate_ids - confirmed_ids),
            ):
                if trade_ids:
                    candidate_groups.append(
                        (
                            likelihood_ratio * priors[is_confirmed],
                            pattern,
                            is_confirmed,
                            trade_ids,
                        )
                    )
        best_odds, best_pattern, _, best_ids = max(candidate_groups)
        competing_odds = (
            odds
            * len(
                trade_ids - best_ids
                if group_pattern & best_pattern == group_pattern
                else trade_ids
            )
            for odds, group_pattern, _, trade_ids in candidate_groups
        )
        assert (row.trade_id, row.equal_candidates) == (min(best_ids), len(best_ids))
        assert row.confidence == pytest.approx(
            best_odds / (1 + best_odds * len(best_ids) + sum(competing_odds)), rel=1e-9
        )


def test_expected_loss_matches_monte_carlo_simulation(spark, lines):
    base_trade = {
        "id_scheme": "entity",
        "instrument_ref": "E1",
        "currency": "XKA",
        "side": "BUY",
        "quantity": 10,
    }
    history = [
        base_trade
        | {
            "traded_at": datetime(2025, 1, 1) + timedelta(days=day),
            "price": money(100 + day % 2 * 2),
        }
        | {"counterparty": counterparty, "settle_failed": day % fail_interval == 0}
        for day in range(61)
        for counterparty, fail_interval in (("shaky", 2), ("solid", 30))
    ]
    open_trades = [
        base_trade | {"counterparty": counterparty, "price": money(97)}
        for counterparty in ("shaky", "solid")
    ]
    overdue_trade = open_trades[0] | {"settle_date": date(2024, 12, 9)}
    report = settlement_risk(
        make_duplicated_trade_feed(spark, [*history, *open_trades, overdue_trade, {}]),
        lines,
        replace_days=4,
    )
    null_counterparty, high_risk, low_risk = report.orderBy("counterparty").collect()

    volatility = math.log(1.02) / 0.6745 * math.sqrt(4)
    losses = np.maximum(
        1000
        * np.random.default_rng(7).logistic(
            0.03, volatility * math.sqrt(3) / math.pi, 10**6
        ),
        0,
    )
    assert (high_risk.open_trades, high_risk.overdue_trades, high_risk.exposure) == (
        1,
        1,
        1000,
    )
    assert high_risk.expected_loss == pytest.approx(
        high_risk.expected_fails * losses.mean(), rel=0.01
    )
    assert (
        high_risk.stress_loss
        == low_risk.stress_loss
        == pytest.approx(np.quantile(losses, 0.99), rel=0.01)
    )
    assert high_risk.expected_loss > 2 * low_risk.expected_loss
    assert (
        null_counterparty.open_trades,
        null_counterparty.unvalued_trades,
        null_counterparty.expected_loss,
    ) == (1, 1, 0)
