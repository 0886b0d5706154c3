"""Hybrid logical clock (HLC) IDs that preserve per-publisher event order despite bursts and clock regressions.

A publisher's logical time is the running maximum of its clock readings, and its counter is the number of events since
that maximum was first reached. This is the local-event rule of Kulkarni et al., "Logical Physical Clocks" (2014).
Publishers don't exchange clocks, so ordering across publishers is chronological, not causal.

Events have a unique ``event_id``, a ``publisher_code``, a ``seq`` in production order and a ``clock_time``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import event_ids
from recordflow.functions.columns import quoted
from recordflow.functions.times import to_epoch_millis
from recordflow.operators.keyed import first_per_key, last_per_key, join_lookup
from recordflow.operators.ordered import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)

CLOCK_COLUMNS = ("publisher_code", "hlc_ms", "counter")

_TIMING_COLUMNS = ("event_id", "publisher_code", "seq", "clock_time")


def stamp(events: DataFrame, clocks: DataFrame | None = None) -> DataFrame:
    """Deduplicate events and add ``hlc_ms``, ``counter`` and ``hlc_id``.

    To resume from earlier events, pass their ``get_latest_clocks`` result as ``clocks``. A value that overflows its ID
    field, such as a counter above 65535, fails the job. Clocks are computed on four narrow columns, so the remaining
    columns are shuffled only once.
    """
    readings = _get_clock_readings(events.select(*_TIMING_COLUMNS))
    if clocks is not None:
        # A stored clock becomes its publisher's first reading (null seq); the join on event_id below drops it.
        initial_readings = clocks.select(*CLOCK_COLUMNS).withColumnsRenamed(
            {"hlc_ms": "reading", "counter": "head_start"}
        )
        readings = readings.unionByName(initial_readings, allowMissingColumns=True)
    hlc_id = event_ids.hlc_id(
        F.col("hlc_ms"), F.col("counter"), F.col("publisher_code"), F.col("event_id")
    )
    event_clocks = _with_hlc(readings).select("event_id", "hlc_ms", "counter")
    stamped_events = first_per_key(events, ["event_id"], ["event_id"]).join(
        event_clocks, "event_id"
    )
    return stamped_events.select(
        *map(quoted, events.columns),
        "hlc_ms",
        F.col("counter").cast("int"),
        hlc_id.alias("hlc_id")
    )


def get_latest_clocks(stamped_events: DataFrame) -> DataFrame:
    """Return the latest (``hlc_ms``, ``counter``) pair for each publisher."""
    return last_per_key(
        stamped_events.select(*CLOCK_COLUMNS), ["publisher_code"], ["hlc_ms", "counter"]
    )


def with_ulids(events: DataFrame) -> DataFrame:
    """Deduplicate events and add a plain ``ulid``, which sorts by the uncorrected clock time."""
    ulid = event_ids.ulid(F.col("reading"), F.col("event_id"))
    return _get_clock_readings(events).select(
        *map(quoted, events.columns), ulid.alias("ulid")
    )


def timestamp_ties(events: DataFrame) -> DataFrame:
    """Find millisecond timestamps shared by multiple events and summarize their distribution across publishers."""
    readings = _get_clock_readings(
        events.select("event_id", "publisher_code", "clock_time")
    )
    publisher_counts = readings.groupBy(
        F.col("reading").alias("clock_ms"), "publisher_code"
    ).count()
    timestamp_counts = publisher_counts.groupBy("clock_ms").agg(
        F.sum("count").alias("event_count"),
        F.count("*").alias("publisher_count"),
        F.max("count").alias("max_per_publisher"),
    )
    return timestamp_counts.filter("event_count > 1")


def summarize_clock_skew(events: DataFrame, hosts: DataFrame) -> DataFrame:
    """Report the frequency and size of clock regressions and the maximum counter for each publisher."""
    readings = _get_clock_readings(events.select(*_TIMING_COLUMNS))
    reading = F.col("reading")
    hlc_ms = F.col("hlc_ms")
    clocks = _with_hlc(
        readings, previous=RunningAggregate("last", reading, earlier_only=True)
    )
    report = clocks.groupBy("publisher_code").agg(
        F.count("*").alias("event_count"),
        F.count_if(reading < F.col("previous")).alias("backward_steps"),
        F.count_if(reading < hlc_ms).alias("corrected_events"),
        F.max(hlc_ms - reading).alias("max_behind_ms"),
        F.max("counter").alias("max_counter"),
    )
    return hosts.select("publisher_code", "data_center").join(
        report, "publisher_code", "right"
    )


def derive_publisher_codes(hosts: DataFrame, events: DataFrame) -> DataFrame:
    """Return the code each registered publisher would derive for itself, with a ``collides`` flag and event count.

    The check is needed because a 12-bit hash reaches a 50% collision probability at about 75 hosts per data center.
    """
    derived_codes = hosts.withColumn(
        "derived_id",
        event_ids.derived_publisher_code(F.col("dc_number"), F.col("host_name")),
    )
    collision_flags = derived_codes.groupBy("derived_id").agg(
        (F.count("*") > 1).alias("collides")
    )
    event_counts = events.groupBy("publisher_code").agg(
        F.count_distinct("event_id").alias("event_count")
    )
    return (
        join_lookup(derived_codes, collision_flags, ["derived_id"])
        .join(event_counts, "publisher_code", "left")
        .withColumn("dc_digit", F.substring("derived_id", 1, 1))
        .select(
            "publisher_code",
            "host_name",
            "dc_digit",
            "derived_id",
            "collides",
            "event_count",
        )
        .fillna({"event_count": 0})
    )


def _get_clock_readings(events: DataFrame) -> DataFrame:
    """Deduplicate events and add the clock ``reading`` in epoch milliseconds and the initial counter, ``head_start``."""
    return events.distinct().withColumns(
        {"reading": to_epoch_millis(F.col("clock_time")), "head_start": F.lit(0)}
    )


def _with_hlc(readings: DataFrame, **extra_aggregates: RunningAggregate) -> DataFrame:
    """Add ``hlc_ms``, ``counter`` and any extra running aggregates to the readings.

    Both clock values come from a single running maximum, which can be parallelized across tasks. It selects the highest
    reading, breaking ties by earliest position. The counter is the offset from that position.
    """
    ordered = with_global_row_number(
        readings, ["publisher_code", "seq", "event_id"], "_position"
    )
    position = F.col("_position")
    running_max = F.col("_peak")
    candidate = F.struct("reading", (F.col("head_start") - position).alias("offset"))
    clocks = with_running_aggregates(
        ordered,
        "publisher_code",
        "_position",
        {"_peak": RunningAggregate("max", candidate), **extra_aggregates},
    )
    return clocks.withColumns(
        {"hlc_ms": running_max["reading"], "counter": position + running_max["offset"]}
    )
