"""Streaming tests that restart each stream between batches and inject a mid-batch crash after each table write."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from recordflow.jobs.event_store import EventStore
from recordflow.jobs.reference_store import ReferenceStore
from recordflow.models.fails import train_fail_model, with_fail_probability
from recordflow.sources.inputs import stream_input
from recordflow.sources.tables import Table
from recordflow.streaming.events import (
    OrderStates,
    PublisherActivity,
    StampedEvents,
    start_landing,
)
from recordflow.streaming.mapping import start_mapping
from recordflow.streaming.pointers import LivePointers
from recordflow.streaming.trades import TradeTable, start_enrichment, start_scoring
from tests.helpers import (
    from_epoch_millis,
    make_delivery,
    event_id,
    collect_sorted_rows,
    make_sheets,
    table,
)

HOUR_MS = 3_600_000
YEAR_MS = 365 * 24 * HOUR_MS


@pytest.fixture
def feed_stream(spark, tmp_path, monkeypatch):
    """Return a function that feeds batches to a stream, crashing and restarting it once after each table commit."""
    crashed_commits = set()
    original_commit = Table._commit

    def commit_and_crash(self, df, retained_commits, label):
        original_commit(self, df, retained_commits, label)
        if (self.path, label) not in crashed_commits:
            crashed_commits.add((self.path, label))
            raise InterruptedError("simulated crash")

    def run(input_name, batches, start_query, *args, checkpoint="checkpoint"):
        monkeypatch.setattr(Table, "_commit", commit_and_crash)
        for batch in batches:
            df = table(spark, input_name, batch) if isinstance(batch, list) else batch
            df.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
            while True:
                stream = stream_input(spark, str(tmp_path / "landing"), input_name)
                try:
                    start_query(
                        stream, *args, str(tmp_path / checkpoint), True
                    ).awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert "simulated crash" in str(error)

    return run


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def make_trade(trade_id, year, **columns):
    return {"trade_id": trade_id, "received_at": datetime(year, 1, 1), **columns}


def test_mapped_records_are_appended_exactly_once(spark, feed_stream, output):
    config = {"mappings": [{"from": "record_id", "to": ["key.id"]}]}
    feed_stream("customer_records", [[(1, 7)], [(2, 7)]], start_mapping, config, output)
    assert collect_sorted_rows(spark.read.parquet(output), "key.id") == [(1,), (2,)]


def test_hlc_state_persists_across_batches_and_ignores_duplicates(
    spark, feed_stream, output
):
    first = [
        (1, "000A", 10, from_epoch_millis(100)),
        (2, "000A", 20, from_epoch_millis(105)),
        (3, "000B", 1, from_epoch_millis(500)),
    ]
    second = [
        first[1],
        (4, "000A", 30, from_epoch_millis(103)),
        (4, "000A", 30, from_epoch_millis(103)),
    ]
    third = [
        first[0],
        (5, "000A", 15, from_epoch_millis(101)),
        (6, "000A", 40, from_epoch_millis(106)),
        (7, "000B", 2, from_epoch_millis(7)),
    ]
    stamped = StampedEvents(spark, output)
    feed_stream("publisher_events", [first, second, first, third], stamped.start)
    expected = [
        (1, 100, 0),
        (2, 105, 0),
        (3, 500, 0),
        (4, 105, 1),
        (5, 105, 2),
        (6, 106, 0),
        (7, 500, 1),
    ]
    assert (
        collect_sorted_rows(stamped.read(), "event_id", "hlc_ms", "counter") == expected
    )


def test_event_store_accepts_late_events_and_drops_late_duplicates(
    spark, feed_stream, output
):
    batches = [
        [make_delivery(1, "malformed")],
        [make_delivery(2, event_id(5)), make_delivery(3, event_id(9 * YEAR_MS))],
        [
            make_delivery(4, event_id(5), at=10 * YEAR_MS),
            make_delivery(5, event_id(1), at=10 * YEAR_MS),
        ],
    ]
    store = EventStore(spark, output)
    feed_stream("queue_deliveries", batches, start_landing, store)
    assert collect_sorted_rows(store.read(), "delivery_id") == [(2,), (3,), (5,)]

    feed_stream(
        "queue_deliveries",
        [[make_delivery(6, event_id(6))]],
        start_landing,
        store,
        checkpoint="started-over",
    )
    assert collect_sorted_rows(store.read(), "delivery_id") == [(2,), (3,), (5,), (6,)]
    assert collect_sorted_rows(store.set_aside.read(), "delivery_id") == [(1,)]


def test_late_events_do_not_overwrite_newer_order_state(spark, feed_stream, output):
    batches = [
        [
            make_delivery(1, event_id(9), at=50, order_ref="A"),
            make_delivery(2, event_id(1), order_ref="B"),
            make_delivery(3, event_id(2)),
        ],
        [
            make_delivery(4, event_id(8), order_ref="A"),
            make_delivery(5, event_id(3), order_ref="B"),
            make_delivery(6, "x", order_ref="B"),
        ],
        [
            make_delivery(7, event_id(9), at=40, order_ref="A"),
            make_delivery(8, event_id(3), order_ref="B"),
        ],
    ]
    states = OrderStates(spark, output)
    feed_stream("queue_deliveries", batches, states.start)
    assert collect_sorted_rows(states.read(), "order_ref", "delivery_id") == [
        ("A", 7),
        ("B", 5),
    ]


def test_late_events_update_past_hourly_aggregates(spark, feed_stream, output):
    batches = [
        [
            make_delivery(1, event_id(5)),
            make_delivery(2, event_id(5)),
            make_delivery(3, event_id(HOUR_MS)),
        ],
        [
            make_delivery(4, event_id(5), at=YEAR_MS),
            make_delivery(5, event_id(HOUR_MS - 1), at=YEAR_MS),
        ],
    ]
    activity = PublisherActivity(spark, output)
    feed_stream("queue_deliveries", batches, activity.start)
    assert collect_sorted_rows(activity.read()) == [
        ("000A", from_epoch_millis(0), 2, 4, event_id(5), event_id(HOUR_MS - 1)),
        (
            "000A",
            from_epoch_millis(HOUR_MS),
            1,
            1,
            event_id(HOUR_MS),
            event_id(HOUR_MS),
        ),
    ]


def test_pointer_updates_and_retirements_are_not_reverted_by_stale_sheet(
    spark, feed_stream, output
):
    def make_listing(entity_id, alt_a):
        return entity_id, None, alt_a, None, f"line of {alt_a}"

    batches = [
        {
            2: [
                make_listing("E1", "moved"),
                make_listing("E1", "dropped"),
                make_listing("E1", "shared"),
                make_listing("E2", "shared"),
            ]
        },
        {
            3: [
                make_listing("E1", "contested"),
                make_listing("E3", "moved"),
                make_listing("E3", "contested"),
            ]
        },
        {1: [make_listing("E1", "moved"), make_listing("E2", "ancient")]},
    ]
    pointers = LivePointers(spark, output)
    feed_stream(
        "instrument_sheet",
        [make_sheets(spark, batch) for batch in batches],
        pointers.start,
    )
    assert collect_sorted_rows(pointers.read(), "alt_id", "status", "entity_id") == [
        ("ancient", "retired", None),
        ("contested", "ambiguous", None),
        ("dropped", "retired", None),
        ("moved", "active", "E3"),
        ("shared", "active", "E2"),
    ]


def test_last_row_wins_for_duplicate_lines_in_a_sheet(spark, tmp_path):
    pointers = LivePointers(spark, str(tmp_path), buckets=2)
    pointers.add(
        make_sheets(
            spark,
            {
                1: [
                    ("E1", None, "first", None, "L1"),
                    (None, None, "second", None, None),
                ]
            },
        ),
        "only",
    )
    assert collect_sorted_rows(pointers.read()) == [
        ("alt_a", "first", "retired", None),
        ("alt_a", "second", "active", "E1"),
    ]


def test_sheet_can_be_split_across_out_of_order_batches(spark, output, tmp_path):
    rows = [
        ("E1", None, "first", None, "L1"),
        ("E2", None, "second"),
        (None, None, "stray"),
    ]
    sheet = make_sheets(spark, {1: [*rows, (None, None, "last", None, "L2")]})
    for predicate in ("row_no > 2", "row_no = 1", "row_no = 2"):
        sheet.filter(predicate).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
    pointers = LivePointers(spark, output, buckets=2)
    stream = stream_input(
        spark, str(tmp_path / "landing"), "instrument_sheet", max_files=1
    )
    pointers.start(
        stream, str(tmp_path / "checkpoint"), catch_up=True
    ).awaitTermination()
    assert collect_sorted_rows(pointers.read(), "alt_id", "entity_id") == [
        ("first", "E1"),
        ("last", "E2"),
    ]


def test_each_trade_is_enriched_exactly_once(spark, feed_stream, output, tmp_path):
    store = ReferenceStore(spark, str(tmp_path / "reference-data"))
    store.build(make_sheets(spark, {1: [("E1", "I1", "a1", "b1", "L1")]}))
    old_trade = make_trade(1, 2001, id_scheme="alt_b", instrument_ref="b1")
    batches = [
        [old_trade, old_trade, make_trade(2, 2025)],
        [old_trade, make_trade(3, 2001, id_scheme="entity", instrument_ref="E1")],
    ]
    enriched = TradeTable(spark, output)
    feed_stream("trade_feed", batches, start_enrichment, store, enriched)
    expected = [(1, "resolved", "I1"), (2, "bad_scheme", None), (3, "resolved", "I1")]
    assert (
        collect_sorted_rows(enriched.read(), "trade_id", "status", "isin") == expected
    )


def test_streaming_scores_match_batch_scores(spark, feed_stream, output, tmp_path):
    history = [
        make_trade(
            trade_id,
            2020,
            counterparty=f"c{trade_id % 2}",
            settle_failed=trade_id % 4 == 0,
        )
        for trade_id in range(40)
    ]
    model = train_fail_model(table(spark, "trade_feed", history))
    model.save(str(tmp_path / "model"))
    incoming_trades = [
        make_trade(1, 2001, counterparty="c0"),
        make_trade(2, 2025, counterparty="unseen", quantity=-5),
        make_trade(3, 2025),
    ]
    streaming_scores = TradeTable(spark, output)
    feed_stream(
        "trade_feed",
        [incoming_trades[:2], incoming_trades],
        start_scoring,
        str(tmp_path / "model"),
        streaming_scores,
    )
    batch_scores = with_fail_probability(
        table(spark, "trade_feed", incoming_trades), model
    )
    assert collect_sorted_rows(
        streaming_scores.read(), "trade_id", "fail_probability"
    ) == collect_sorted_rows(batch_scores, "trade_id", "fail_probability")
