"""Event ID assignment and a deduplicated event store that supports ID range scans."""

import re
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions import event_ids
from recordflow.functions.times import EPOCH, MILLISECOND, to_naive_utc
from recordflow.operators.clock import stamp
from recordflow.operators.deliveries import DELIVERY_ORDER, malformed, well_formed
from recordflow.operators.keyed import first_per_key
from recordflow.sources.tables import DatedTable, UpsertTable
from recordflow.sources.workspace import write_parquet


def stamp_events(events: DataFrame, output_path: str) -> DataFrame:
    """Write each distinct event, with all its columns and its hybrid logical clock ID, to a new directory."""
    return write_parquet(stamp(events), output_path)


class EventStore:
    """Stores events partitioned by the date encoded in their ID and sorted by ID.

    Positions aren't stored because a late event would shift all later ones. Use ``with_event_position`` after reading.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.events = DatedTable(
            spark,
            f"{path}/events",
            key="hlc_id",
            date="event_date",
            first_by=DELIVERY_ORDER,
        )
        deduplicate = partial(first_per_key, key=["delivery_id"], order=["commit"])
        self.set_aside = UpsertTable(spark, f"{path}/malformed", deduplicate)

    def load(self, deliveries: DataFrame, label: str | None = None) -> None:
        """Append the first delivery of each new event and quarantine malformed deliveries.

        Stored events are immutable, so replays, backfills and retries of an interrupted load are all safe.
        """
        hlc_id = F.col("hlc_id")
        valid_deliveries = well_formed(deliveries).withColumn(
            "event_date", event_ids.id_date(hlc_id)
        )
        decoded_columns = {
            "publisher_code": event_ids.id_publisher(hlc_id),
            "event_time": event_ids.id_time(hlc_id),
        }
        self.events.append(
            self.events.unseen(valid_deliveries).withColumns(decoded_columns), label
        )
        self.set_aside.upsert(malformed(deliveries), label)

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        publisher: str | None = None,
    ) -> DataFrame:
        """Return stored events, optionally filtered by publisher and an inclusive time range at millisecond precision.

        Naive datetimes are treated as UTC. A time range prunes partitions by date and row groups by ID.
        """
        events = self.events.read()
        if start is not None or end is not None:
            events = events.filter(_in_time_range(start, end))
        if publisher is not None:
            if not re.fullmatch(event_ids.PUBLISHER_CODE, publisher):
                raise ConfigError(
                    f"A publisher code has four upper-case hex digits: '{publisher}'"
                )
            events = events.filter(F.col("publisher_code") == publisher)
        return events


def _in_time_range(start: datetime | None, end: datetime | None) -> Column:
    start_ms = 0 if start is None else (to_naive_utc(start) - EPOCH) // MILLISECOND
    end_ms = (
        event_ids.MAX_MILLIS
        if end is None
        else (to_naive_utc(end) - EPOCH) // MILLISECOND
    )
    partition_filter = F.unix_date("event_date").between(
        (start_ms * MILLISECOND).days, (end_ms * MILLISECOND).days
    )
    return partition_filter & F.col("hlc_id").between(
        *event_ids.id_bounds(start_ms, end_ms)
    )
