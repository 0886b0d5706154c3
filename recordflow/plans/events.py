"""Queries that assign event IDs and store, order and analyze events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import event_ids
from recordflow.jobs.event_store import EventStore, stamp_events
from recordflow.operators import clock, deliveries
from recordflow.sources.inputs import read_input
from recordflow.sources.workspace import new_folder_path

_BUSIEST_PUBLISHER = "000A"
_NIGHT_SHIFT = (datetime(2025, 7, 15, 18), datetime(2025, 7, 16, 6))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "publisher_events")


def _read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "publisher_hosts")


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "queue_deliveries")


def _build_event_store(spark: SparkSession, data_dir: str) -> EventStore:
    store = EventStore(spark, new_folder_path(spark, "event-store"))
    store.load(_read_deliveries(spark, data_dir))
    return store


def _number_events(events: DataFrame, *columns: str) -> DataFrame:
    return deliveries.with_event_position(events.select("hlc_id", *columns)).select(
        "hlc_id", "event_position", *columns
    )


def select_id_fields(stamped_events: DataFrame) -> DataFrame:
    """Select the clock state and ID columns of stamped events, omitting the payload."""
    prefix = event_ids.id_prefix(F.col("hlc_id")).alias("id_prefix")
    return stamped_events.select(
        "event_id", "publisher_code", "hlc_ms", "counter", prefix, "hlc_id"
    )


def stamp_publisher_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event with its hybrid logical clock (HLC) ID and return the ID fields."""
    return select_id_fields(
        stamp_events(_events(spark, data_dir), new_folder_path(spark, "stamped-events"))
    )


def assign_ulids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a plain ULID to every event."""
    events = _events(spark, data_dir).select("event_id", "clock_time")
    return clock.with_ulids(events).select(
        "event_id", F.substring("ulid", 1, 10).alias("time_prefix"), "ulid"
    )


def derive_publisher_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive publisher codes from data center and host name, and flag collisions."""
    return clock.derive_publisher_codes(
        _read_hosts(spark, data_dir), _events(spark, data_dir)
    )


def timestamp_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find millisecond timestamps shared by multiple events."""
    return clock.timestamp_ties(_events(spark, data_dir))


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clock skew per publisher."""
    return clock.summarize_clock_skew(
        _events(spark, data_dir), _read_hosts(spark, data_dir)
    )


def decode_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered ID into its components, including publisher and event time."""
    decoded = deliveries.decode_ids(
        _read_deliveries(spark, data_dir), _read_hosts(spark, data_dir)
    )
    fields = ("event_time", "counter", "publisher_code", "tie_breaker")
    return decoded.select(
        "delivery_id", "well_formed", *fields, "host_name", "data_center"
    )


def priority_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all delivered events, breaking HLC ties by data center priority."""
    return deliveries.rank_by_priority(
        _read_deliveries(spark, data_dir), _read_hosts(spark, data_dir)
    )


def load_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queue deliveries into an event store and return all events, numbered in global order."""
    events = _build_event_store(spark, data_dir).read()
    return _number_events(
        events, "event_time", "delivery_id", "order_ref", "event_type", "payload"
    )


def events_in_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the night shift's events from the store, numbered in event order."""
    return _number_events(
        _build_event_store(spark, data_dir).read(*_NIGHT_SHIFT), "event_type", "payload"
    )


def events_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one publisher's full history from the store, numbered in event order."""
    history = _build_event_store(spark, data_dir).read(publisher=_BUSIEST_PUBLISHER)
    return _number_events(history, "event_time", "event_type", "payload")


def events_publisher_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one publisher's night shift events from the store, numbered in event order."""
    events = _build_event_store(spark, data_dir).read(
        *_NIGHT_SHIFT, publisher=_BUSIEST_PUBLISHER
    )
    return _number_events(events, "event_type", "payload")


def merge_replayed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live events, merge in replays and backfills, and flag payload conflicts with the stored events."""
    queue_deliveries = _read_deliveries(spark, data_dir)
    replays = queue_deliveries.filter("channel != 'live'")
    store = EventStore(spark, new_folder_path(spark, "event-store"))
    store.load(queue_deliveries.filter("channel = 'live'"))
    store.load(replays)
    origin = F.when(F.col("channel") == "live", "history").otherwise("merged")
    merged = store.read().select(
        "hlc_id", origin.alias("origin"), "delivery_id", "payload"
    )
    return deliveries.with_replay_counts(merged, replays)


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-order deliveries per broker and channel."""
    return deliveries.summarize_out_of_order(_read_deliveries(spark, data_dir))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery lag quantiles per broker and channel."""
    return deliveries.estimate_lag_quantiles(_read_deliveries(spark, data_dir))


def order_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's timeline, sequenced by event ID rather than arrival time."""
    return deliveries.order_timelines(
        deliveries.deduplicate_deliveries(
            deliveries.well_formed(_read_deliveries(spark, data_dir))
        )
    )
