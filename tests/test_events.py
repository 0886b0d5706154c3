import random
from datetime import UTC, timedelta, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions.event_ids import MAX_MILLIS, ULID_ALPHABET
from recordflow.functions.times import to_epoch_millis
from recordflow.jobs.event_store import EventStore
from recordflow.operators import clock, deliveries
from recordflow.session import spark_settings
from recordflow.sources.workspace import materialize
from tests.helpers import (
    from_epoch_millis,
    make_delivery,
    event_id,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

DAY_MS = 86_400_000


def events(spark, rows):
    return table(
        spark,
        "publisher_events",
        [
            (key, publisher, seq, from_epoch_millis(ms))
            for key, publisher, seq, ms in rows
        ],
    )


def test_ids_sort_by_time_then_counter_then_publisher(spark):
    rows = [
        (4, "000A", 3, 101),
        (3, "000B", 1, 101),
        (1, "000A", 1, 100),
        (2, "000A", 2, 101.9),
        (5, "000B", 2, 102),
    ]
    assert [
        key
        for _, key in collect_sorted_rows(
            clock.stamp(events(spark, rows)), "hlc_id", "event_id"
        )
    ] == [1, 2, 3, 4, 5]


def test_hlc_matches_sequential_reference_implementation(spark, short_stretches):
    rng = random.Random(5)
    rows = [
        (
            key,
            rng.choice(["000A", "000A", "000B", "FFFF"]),
            key // 3 - 20,
            1000 + key // 10 + rng.uniform(-5, 5),
        )
        for key in range(400)
    ]
    state, expected = {}, []
    for key, publisher, _, clock_ms in rows:
        last_ms, counter = state.get(publisher, (-1, 0))
        state[publisher] = (
            (int(clock_ms), 0) if int(clock_ms) > last_ms else (last_ms, counter + 1)
        )
        expected.append((key, *state[publisher]))

    stamped_df = clock.stamp(events(spark, rng.sample(rows + rows[:50], 450)))
    assert collect_sorted_rows(stamped_df, "event_id", "hlc_ms", "counter") == expected
    first_batch_df = clock.stamp(events(spark, rows[:170]))
    second_batch_df = clock.stamp(
        events(spark, rows[170:]), clock.get_latest_clocks(first_batch_df)
    )
    assert collect_sorted_rows(
        first_batch_df.union(second_batch_df)
    ) == collect_sorted_rows(stamped_df)


@pytest.mark.parametrize(
    ("publisher", "reading", "message"),
    [("000A", -1, "time -1"), ("000a", 1, "code 000a")],
)
def test_invalid_id_components_raise_error(spark, publisher, reading, message):
    with pytest.raises(PySparkException, match=message):
        clock.stamp(events(spark, [(1, publisher, 1, reading)])).collect()


def test_counter_allows_max_value_and_raises_on_overflow(spark):
    def get_max_id(num_events):
        burst_df = spark.range(num_events).selectExpr(
            "id AS event_id",
            "'000A' AS publisher_code",
            "id AS seq",
            "TIMESTAMP_NTZ '2025-01-01' AS clock_time",
        )
        return clock.stamp(burst_df).selectExpr("max(hlc_id)").first()[0]

    assert "-FFFF-000A-" in get_max_id(65536)
    with pytest.raises(PySparkException, match="counter 65536"):
        get_max_id(65537)


def test_hlc_computation_prunes_payload_column(spark, written_plans):
    stamped_df = clock.stamp(materialize(events(spark, [(1, "000A", 1, 5)] * 2)))
    assert "payload" not in written_plans[-1]
    assert collect_sorted_rows(stamped_df, "event_id", "payload", "hlc_ms") == [
        (1, None, 5)
    ]


def test_ulid_encodes_timestamp_and_full_key(spark):
    rows = [
        (key, "000A", 1, ms)
        for key, ms in [
            (0, 0),
            (-1, 31),
            (2**63 - 1, 2**40),
            (-(2**63), 2**40),
            (7, 2**40),
        ]
    ]
    ulids_df = clock.with_ulids(events(spark, rows))
    for key, clock_ms, ulid in collect_sorted_rows(
        ulids_df, "event_id", to_epoch_millis(F.col("clock_time")), "ulid"
    ):
        decoded = sum(
            ULID_ALPHABET.index(digit) * 32**exponent
            for exponent, digit in enumerate(reversed(ulid))
        )
        assert (len(ulid), decoded >> 80, decoded % 2**64) == (
            26,
            clock_ms,
            key % 2**64,
        )


def test_epoch_millis_round_down_and_ignore_session_timezone(spark):
    dst_gap_ms = 1_710_037_805_000
    timestamps_df = table(
        spark,
        "time timestamp_ntz",
        [(from_epoch_millis(ms),) for ms in (-0.5, 0.999, dst_gap_ms)],
    )
    assert collect_sorted_rows(timestamps_df, to_epoch_millis(F.col("time"))) == [
        (-1,),
        (0,),
        (dst_gap_ms,),
    ]


def test_store_keeps_first_delivery_and_quarantines_malformed_ids(spark, tmp_path):
    valid_id = event_id(0xAB)
    # These IDs are intentionally malformed.
    malformed_ids = [
        None,
        "",
        valid_id.lower(),
        f"{valid_id}\n",
        f" {valid_id}",
        valid_id[:-1],
    ]
    initial_batch = [
        make_delivery(1, valid_id, at=9),
        make_delivery(3, valid_id, at=5),
        make_delivery(2, valid_id, at=5),
    ]
    initial_batch += [make_delivery(4, event_id(MAX_MILLIS))]
    initial_batch += [
        make_delivery(10 + index, hlc_id) for index, hlc_id in enumerate(malformed_ids)
    ]
    replay_batch = [
        make_delivery(5, valid_id, at=1),
        make_delivery(6, event_id(1), at=30 * DAY_MS),
        make_delivery(7, event_id(MAX_MILLIS)),
    ]
    for batch in (initial_batch, replay_batch, initial_batch):
        store = EventStore(spark, str(tmp_path))
        store.load(table(spark, "queue_deliveries", batch))
    assert collect_sorted_rows(
        deliveries.with_event_position(store.read()), "event_position", "delivery_id"
    ) == [(1, 6), (2, 2), (3, 4)]
    assert store.set_aside.read().count() == len(malformed_ids)


def test_store_load_shuffles_payloads_once(spark, tmp_path, written_plans):
    deliveries_df = table(
        spark,
        "queue_deliveries",
        [make_delivery(index, event_id(index % 3)) for index in range(9)],
    )
    EventStore(spark, str(tmp_path)).load(deliveries_df)
    assert written_plans[0].count("Exchange") == 1


def test_range_read_is_inclusive_and_pushes_down_filters(spark, tmp_path):
    id_components = [
        (DAY_MS - 1, 0xFFFF),
        (DAY_MS,),
        (DAY_MS + 1, 0, "000B"),
        (DAY_MS + 2, 0xFFFF),
        (DAY_MS + 3,),
    ]
    ids = [event_id(*components) for components in id_components]
    store = EventStore(spark, str(tmp_path))
    store.load(
        table(
            spark,
            "queue_deliveries",
            [make_delivery(index, hlc_id) for index, hlc_id in enumerate(ids)],
        )
    )
    start = (
        from_epoch_millis(DAY_MS)
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=9)))
    )
    end = from_epoch_millis(DAY_MS + 2)
    assert collect_sorted_rows(store.read(start, end), "delivery_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(store.read(start, end, "000A"), "delivery_id") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        store.read(end=from_epoch_millis(DAY_MS)), "delivery_id"
    ) == [(0,), (1,)]
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filters = get_physical_plan(store.read(start, end, "000A")).partition(
            "PartitionFilters"
        )[2]
    partition_filters, _, pushed_filters = filters.partition("Pushed")
    assert (
        "event_date" in partition_filters
        and "LessThanOrEqual(hlc_id" in pushed_filters
        and "EqualTo(publisher_code" in pushed_filters
    )
    with pytest.raises(ConfigError, match="hex digits"):
        store.read(publisher="A")


def test_priority_only_breaks_ties_on_time_and_counter(spark):
    hosts_df = table(
        spark,
        "publisher_hosts",
        [("000A", "a", "dc1", 1, None), ("000B", "b", "dc2", 2, 0)],
    )
    expected = [
        event_id(1, 0, "000B"),
        event_id(1, 0, "000A"),
        event_id(1, 0, "100A"),
        event_id(1, 1, "000B"),
    ]
    deliveries_df = table(
        spark,
        "queue_deliveries",
        [make_delivery(index, hlc_id) for index, hlc_id in enumerate(expected * 2)],
    )
    ranked_df = deliveries.rank_by_priority(deliveries_df, hosts_df)
    assert collect_sorted_rows(ranked_df, "event_position", "hlc_id") == list(
        enumerate(expected, 1)
    )


def test_region_weight_takes_precedence_over_data_center_priority(spark):
    host_rows = [
        ("000A", "west", 0),
        ("000B", "east", 9),
        ("000C", "north", 3),
        ("000D", None, 0),
    ]
    hosts_df = table(
        spark, "publisher_code string, region string, dc_priority int", host_rows
    )
    ids = [event_id(1, 0, f"000{letter}") for letter in "CBADE"]
    deliveries_df = table(
        spark,
        "queue_deliveries",
        [make_delivery(index, hlc_id) for index, hlc_id in enumerate(ids)],
    )
    ranked_df = deliveries.rank_by_priority(
        deliveries_df, hosts_df, {"east": 2.5, "north": 2.5, "west": 1}
    )
    expected = list(zip(range(1, 6), ids, [0x03, 0x09, 0x10, 0xF0, 0xFF]))
    assert (
        collect_sorted_rows(ranked_df, "event_position", "hlc_id", "priority")
        == expected
    )
    with pytest.raises(ConfigError, match="region weights"):
        deliveries.rank_by_priority(
            deliveries_df, hosts_df, {f"region{weight}": weight for weight in range(16)}
        )


def test_payload_conflict_uses_null_safe_comparison(spark):
    originals = [("a", None), ("b", None), ("c", "x"), ("d", "x"), ("e", "x")]
    replays = [("a", None), ("b", ""), ("c", "x"), ("c", None), ("d", "x")]
    schema = "hlc_id string, payload string"
    counts_df = deliveries.with_replay_counts(
        table(spark, schema, originals), table(spark, schema, replays)
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            counts_df, "hlc_id", "replay_count", "payload_conflict"
        )
    ]
    assert actual == [(1, False), (1, True), (2, True), (1, False), (0, False)]


def test_out_of_order_deliveries_are_detected_across_broker_channels(
    spark, short_stretches
):
    ids_by_arrival = [
        event_id(50, 1),
        *map(event_id, (10, 20, 30, 50)),
        event_id(50, 1),
        event_id(60),
    ]
    rows = [
        make_delivery(index, hlc_id, channel="replay" if index == 4 else "live")
        for index, hlc_id in enumerate(ids_by_arrival)
    ]
    summary_df = deliveries.summarize_out_of_order(
        table(spark, "queue_deliveries", rows)
    )
    assert collect_sorted_rows(summary_df) == [
        ("mq", "live", 6, 3, 40),
        ("mq", "replay", 1, 1, 0),
    ]


def test_order_timeline_is_sorted_by_hlc_id(spark, short_stretches):
    steps = [
        ("A", 50, "settled"),
        ("A", 10, "captured"),
        ("B", 5, "captured"),
        ("A", 20, None),
        ("A", 21, "amended"),
    ]
    rows = [
        make_delivery(
            index, event_id(millis), order_ref=order_ref, event_type=event_type
        )
        for index, (order_ref, millis, event_type) in enumerate(
            [*steps, (None, 1, "captured")]
        )
    ]
    timelines_df = deliveries.order_timelines(table(spark, "queue_deliveries", rows))
    assert collect_sorted_rows(
        timelines_df, "order_ref", "step", "previous_type", "elapsed_ms"
    ) == [
        ("A", 1, None, None),
        ("A", 2, "captured", 10),
        ("A", 3, None, 1),
        ("A", 4, "amended", 29),
        ("B", 1, None, None),
    ]
