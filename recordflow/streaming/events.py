"""Streaming jobs that assign event IDs, load events into the store, and maintain materialized views of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.functions.event_ids import id_date, id_millis, id_publisher
from recordflow.functions.numbers import div
from recordflow.functions.times import from_epoch_millis
from recordflow.jobs.event_store import EventStore
from recordflow.operators.clock import CLOCK_COLUMNS, get_latest_clocks, stamp
from recordflow.operators.deliveries import latest_per_order, well_formed
from recordflow.sources.tables import DatedTable, Table, UpsertTable
from recordflow.streaming.batches import start_foreach_batch

_HOUR_MS = 3_600_000


def start_landing(
    deliveries: DataFrame, store: EventStore, checkpoint: str, catch_up: bool = False
) -> StreamingQuery:
    """Start a query that loads deliveries into the event store."""
    return start_foreach_batch(deliveries, store.load, checkpoint, catch_up)


class StampedEvents:
    """Events with their hybrid logical clock (HLC) IDs, and each publisher's clock state as of the last batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._events = DatedTable(
            spark, f"{path}/events", key="event_id", date="clock_date"
        )
        self._clocks = Table(spark, f"{path}/clocks")

    def start(
        self, events: DataFrame, checkpoint: str, catch_up: bool = False
    ) -> StreamingQuery:
        """Start a query that assigns HLC IDs. A late event still gets an ID, which sorts after its successors' IDs."""
        return start_foreach_batch(events, self.add, checkpoint, catch_up)

    def add(self, events: DataFrame, label: str) -> None:
        """Assign HLC IDs to new events and store them, then advance the publisher clocks."""
        clocks = self._clocks.read() if self._clocks.exists() else None
        if not self._events.has(label):
            new_events = self._events.unseen(
                events.withColumn("clock_date", F.to_date("clock_time"))
            )
            self._events.append(stamp(new_events, clocks), label)
        # Derive the clocks from the stored events, so a failure between the two writes doesn't change the result.
        batch_clocks = self._events.added_by(label).select(*CLOCK_COLUMNS)
        self._clocks.replace(
            get_latest_clocks(
                batch_clocks if clocks is None else batch_clocks.union(clocks)
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return all events with their HLC IDs."""
        return self._events.read()


class OrderStates:
    """Each order's latest event by ID, so that late and replayed deliveries can't roll back its state."""

    def __init__(self, spark: SparkSession, path: str):
        self._states = UpsertTable(spark, path, latest_per_order)

    def start(
        self, deliveries: DataFrame, checkpoint: str, catch_up: bool = False
    ) -> StreamingQuery:
        """Start a query that updates the order states."""
        return start_foreach_batch(deliveries, self.add, checkpoint, catch_up)

    def add(self, deliveries: DataFrame, label: str) -> None:
        """Upsert the latest well-formed delivery for each order in the batch."""
        self._states.upsert(
            latest_per_order(well_formed(deliveries).filter("order_ref IS NOT NULL")),
            label,
        )

    def read(self) -> DataFrame:
        """Return the latest delivery for each ``order_ref``."""
        return self._states.read()


class PublisherActivity:
    """Hourly event and delivery counts per publisher, based on the timestamp in each ID. Late data updates them."""

    def __init__(self, spark: SparkSession, path: str):
        self._hours = UpsertTable(spark, f"{path}/hours", _hourly_totals)
        self._counted = DatedTable(
            spark, f"{path}/counted", key="hlc_id", date="event_date"
        )

    def start(
        self, deliveries: DataFrame, checkpoint: str, catch_up: bool = False
    ) -> StreamingQuery:
        """Start a query that updates the hourly counts."""
        return start_foreach_batch(deliveries, self.add, checkpoint, catch_up)

    def add(self, deliveries: DataFrame, label: str) -> None:
        """Add the batch's well-formed deliveries and previously unseen event IDs to the counts."""
        ids = well_formed(deliveries).select(
            "hlc_id", id_date(F.col("hlc_id")).alias("event_date")
        )
        self._counted.append(self._counted.unseen(ids).distinct(), label)
        # Read the new IDs back by batch label, so a replayed batch gets the same IDs.
        new_events = _hourly_increments(
            self._counted.added_by(label), events=1, deliveries=0
        )
        self._hours.upsert(
            _hourly_totals(
                new_events.union(_hourly_increments(ids, events=0, deliveries=1))
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return one row per publisher and hour."""
        return self._hours.read()


def _hourly_increments(ids: DataFrame, events: int, deliveries: int) -> DataFrame:
    """Map each ID to the count increments for its publisher and hour."""
    hlc_id = F.col("hlc_id")
    return ids.select(
        id_publisher(hlc_id).alias("publisher_code"),
        from_epoch_millis(div(id_millis(hlc_id), _HOUR_MS) * _HOUR_MS).alias(
            "hour_start"
        ),
        F.lit(events).alias("event_count"),
        F.lit(deliveries).alias("delivery_count"),
        hlc_id.alias("first_id"),
        hlc_id.alias("last_id"),
    )


def _hourly_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("publisher_code", "hour_start").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("delivery_count").alias("delivery_count"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
