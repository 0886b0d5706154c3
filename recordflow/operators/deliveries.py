"""Process queue deliveries, which may be out of order, late or duplicated, or have a malformed ``hlc_id``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions import event_ids
from recordflow.functions.columns import switch
from recordflow.functions.text import matches
from recordflow.functions.times import to_epoch_millis
from recordflow.operators.keyed import first_per_key
from recordflow.operators.ordered import (
    RunningAggregate,
    with_global_row_number,
    with_running_aggregates,
)

LOWEST_PRIORITY = 15

DELIVERY_ORDER = ("delivered_at", "delivery_id")

_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def well_formed(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose ID can be decoded."""
    return deliveries.filter(event_ids.is_well_formed(F.col("hlc_id")))


def malformed(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries whose ID is null or cannot be decoded."""
    return deliveries.filter(~event_ids.is_well_formed(F.col("hlc_id")))


def lag_ms() -> Column:
    """Return the lag in milliseconds from a well-formed ID's timestamp to its delivery.

    The lag can be negative if the publisher's clock is ahead.
    """
    return to_epoch_millis(F.col("delivered_at")) - event_ids.id_millis(F.col("hlc_id"))


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by event ID, keeping the earliest delivery."""
    return first_per_key(deliveries, ["hlc_id"], DELIVERY_ORDER)


def latest_per_order(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of the highest event ID for each ``order_ref``."""
    return first_per_key(deliveries, ["order_ref"], [F.desc("hlc_id"), *DELIVERY_ORDER])


def with_event_position(events: DataFrame) -> DataFrame:
    """Add ``event_position``, a 1-based row number ordered by time, counter, publisher and tie-breaker."""
    return with_global_row_number(events, ["hlc_id"], "event_position")


def decode_ids(deliveries: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add a ``well_formed`` flag, the ID's four fields and the publisher's host details.

    The decoded fields and host details are null for malformed IDs.
    """
    hlc_id = F.col("hlc_id")
    is_well_formed = F.col("well_formed")
    decoded_df = deliveries.withColumn(
        "well_formed", event_ids.is_well_formed(hlc_id)
    ).withColumns(
        {
            "event_time": F.when(is_well_formed, event_ids.id_time(hlc_id)),
            "counter": F.when(is_well_formed, event_ids.id_counter(hlc_id)),
            "publisher_code": F.when(is_well_formed, event_ids.id_publisher(hlc_id)),
            "tie_breaker": F.when(is_well_formed, event_ids.id_tie_breaker(hlc_id)),
        }
    )
    return _with_host(decoded_df, hosts, "host_name", "data_center")


def rank_by_priority(
    deliveries: DataFrame,
    hosts: DataFrame,
    region_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Rank distinct event IDs by time and counter, breaking ties by data center priority.

    With ``region_weights``, ``hosts`` must have a ``region`` column, and the priority occupies a full byte. Regions
    sort by descending weight, with unweighted regions last. Data center priority breaks ties between equal weights.
    """
    hlc_id = F.col("hlc_id")
    priority = F.coalesce("dc_priority", F.lit(LOWEST_PRIORITY))
    host_columns = ["dc_priority"]
    if region_weights:
        priority = _region_rank(region_weights) * (LOWEST_PRIORITY + 1) + priority
        host_columns = ["region", *host_columns]
    ids_df = (
        well_formed(deliveries)
        .select(hlc_id)
        .distinct()
        .withColumn("publisher_code", event_ids.id_publisher(hlc_id))
    )
    prioritized_df = (
        _with_host(ids_df, hosts, *host_columns)
        .select(hlc_id, priority.alias("priority"))
        .withColumn(
            "priority_id",
            event_ids.with_priority(
                hlc_id, F.col("priority"), digits=len(host_columns)
            ),
        )
    )
    return with_global_row_number(
        prioritized_df, ["priority_id", "hlc_id"], "event_position"
    )


def with_replay_counts(events: DataFrame, replays: DataFrame) -> DataFrame:
    """Add each stored event's ``replay_count``, and flag ``payload_conflict`` if any replay's payload differs."""
    # Wrap the payload in a struct so that min, max and equality treat null like any other value.
    payload = F.struct("payload")
    replay_stats_df = replays.groupBy("hlc_id").agg(
        F.count("*").alias("replay_count"),
        F.min(payload).alias("_lowest"),
        F.max(payload).alias("_highest"),
    )
    return (
        events.join(replay_stats_df, "hlc_id", "left")
        .withColumn(
            "payload_conflict",
            (F.col("_lowest") != payload) | (F.col("_highest") != payload),
        )
        .drop("_lowest", "_highest")
        .fillna({"replay_count": 0, "payload_conflict": False})
    )


def summarize_out_of_order(deliveries: DataFrame) -> DataFrame:
    """Return the count and maximum event-time lateness of out-of-order deliveries per broker and channel.

    A delivery is out of order if its broker has already delivered a higher ID.
    """
    hlc_id = F.col("hlc_id")
    running_max_id = F.col("greatest_id")
    valid_df = well_formed(deliveries).select(
        "broker", "channel", "delivered_at", "delivery_id", hlc_id
    )
    numbered_df = with_global_row_number(
        valid_df, ["broker", "delivered_at", "delivery_id"], "arrival"
    )
    running_max_df = with_running_aggregates(
        numbered_df,
        "broker",
        "arrival",
        {"greatest_id": RunningAggregate("max", hlc_id)},
    )
    is_out_of_order = hlc_id < running_max_id
    lateness_ms = F.when(
        is_out_of_order,
        event_ids.id_millis(running_max_id) - event_ids.id_millis(hlc_id),
    ).otherwise(0)
    return running_max_df.groupBy("broker", "channel").agg(
        F.count("*").alias("delivery_count"),
        F.count_if(is_out_of_order).alias("out_of_order_count"),
        F.max(lateness_ms).alias("max_behind_ms"),
    )


def order_timelines(events: DataFrame) -> DataFrame:
    """Build a timeline for each order from deduplicated events.

    Steps are numbered in event ID order and include the previous event's type and the time elapsed since it.
    """
    order_events_df = events.filter("order_ref IS NOT NULL").select(
        "order_ref", "hlc_id", "event_type"
    )
    hlc_id = F.col("hlc_id")
    event_millis = event_ids.id_millis(hlc_id)
    aggregates = {
        "step": RunningAggregate("sum", F.lit(1)),
        "previous": RunningAggregate(
            "last",
            F.struct("event_type", event_millis.alias("millis")),
            earlier_only=True,
        ),
    }
    steps_df = with_running_aggregates(
        with_global_row_number(order_events_df, ["order_ref", "hlc_id"], "place"),
        "order_ref",
        "place",
        aggregates,
    )
    return steps_df.select(
        "order_ref",
        "step",
        hlc_id,
        event_ids.id_time(hlc_id).alias("event_time"),
        "event_type",
        F.col("previous.event_type").alias("previous_type"),
        (event_millis - F.col("previous.millis")).alias("elapsed_ms"),
    )


def estimate_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 lag from event time to delivery per broker and channel."""
    lag_df = well_formed(deliveries).withColumn("lag_ms", lag_ms())
    quantiles = F.percentile_approx(
        "lag_ms", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return lag_df.groupBy("broker", "channel").agg(
        F.count("*").alias("delivery_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
        F.max("lag_ms").alias("max_ms"),
    )


def _region_rank(weights: Mapping[str, float]) -> Column:
    """Return the 0-based dense rank of ``region`` by descending weight."""
    distinct_weights = sorted(set(weights.values()), reverse=True)
    if len(distinct_weights) > LOWEST_PRIORITY:
        raise ConfigError(
            f"An event ID has room for only {LOWEST_PRIORITY} different region weights"
        )
    ranks = {
        region: distinct_weights.index(weight) for region, weight in weights.items()
    }
    return F.coalesce(switch(F.col("region"), ranks), F.lit(LOWEST_PRIORITY))


def _with_host(df: DataFrame, hosts: DataFrame, *columns: str) -> DataFrame:
    """Left-join ``columns`` from the publisher registry.

    The join key is four hex digits, so the lookup has at most 65,536 rows and is safe to broadcast.
    """
    valid_hosts_df = hosts.filter(
        matches(F.col("publisher_code"), event_ids.PUBLISHER_CODE)
    )
    return df.join(
        F.broadcast(valid_hosts_df.select("publisher_code", *columns)),
        "publisher_code",
        "left",
    )
