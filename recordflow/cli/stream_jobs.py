"""Streaming jobs that run until they receive SIGINT or SIGTERM. Each docstring is the job's help text."""

import signal
import threading
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from recordflow.cli.run import Run
from recordflow.jobs.event_store import EventStore
from recordflow.sources.inputs import stream_input
from recordflow.streaming.events import (
    OrderStates,
    PublisherActivity,
    StampedEvents,
    start_landing,
)
from recordflow.streaming.inbox import InboxWatcher
from recordflow.streaming.mapping import start_mapping
from recordflow.streaming.pointers import LivePointers
from recordflow.streaming.trades import TradeTable, start_enrichment, start_scoring

SHARED_SETTINGS_HELP = (
    "Every stream-* job also reads input, checkpoint, [max_files] and [catch_up]."
)


def watch(ctx: Run) -> None:
    """Ingest files as they arrive (same as ingest, plus checkpoint, [poll_seconds])."""
    watcher = InboxWatcher(
        ctx.ingestion(), ctx["checkpoint"], **ctx.optional("poll_seconds")
    )
    _await_termination(watcher.query, watcher.stop)


def stream_records(ctx: Run) -> None:
    """Apply mapping rules to incoming customer records (output, mappings)."""
    _run_stream(ctx, "customer_records", start_mapping, ctx.config, ctx["output"])


def stream_pointers(ctx: Run) -> None:
    """Update reverse pointers from incoming instrument sheets (output, [buckets])."""
    _run_stream(
        ctx,
        "instrument_sheet",
        LivePointers(ctx.spark, ctx["output"], **ctx.optional("buckets")).start,
    )


def stream_enrich(ctx: Run) -> None:
    """Enrich incoming trades with security reference data (output, reference_data, [period])."""
    _run_stream(
        ctx,
        "trade_feed",
        start_enrichment,
        ctx.reference_data(),
        _create_trade_table(ctx),
    )


def stream_score(ctx: Run) -> None:
    """Predict the settlement failure probability of incoming trades (output, model, [period])."""
    _run_stream(
        ctx, "trade_feed", start_scoring, ctx["model"], _create_trade_table(ctx)
    )


def stream_stamp(ctx: Run) -> None:
    """Assign hybrid logical clock IDs to incoming events (output)."""
    _run_stream(ctx, "publisher_events", StampedEvents(ctx.spark, ctx["output"]).start)


def stream_events(ctx: Run) -> None:
    """Load incoming deliveries into an event store (event_store)."""
    _run_stream(
        ctx,
        "queue_deliveries",
        start_landing,
        EventStore(ctx.spark, ctx["event_store"]),
    )


def stream_orders(ctx: Run) -> None:
    """Maintain the latest state of each order (output)."""
    _run_stream(ctx, "queue_deliveries", OrderStates(ctx.spark, ctx["output"]).start)


def stream_activity(ctx: Run) -> None:
    """Maintain hourly counts per publisher (output)."""
    _run_stream(
        ctx, "queue_deliveries", PublisherActivity(ctx.spark, ctx["output"]).start
    )


def _create_trade_table(ctx: Run) -> TradeTable:
    return TradeTable(ctx.spark, ctx["output"], **ctx.optional("period"))


def _run_stream(
    ctx: Run, table_name: str, start_query: Callable[..., StreamingQuery], *args
) -> None:
    stream_df = stream_input(
        ctx.spark, ctx["input"], table_name, **ctx.optional("max_files")
    )
    query = start_query(stream_df, *args, ctx["checkpoint"], **ctx.optional("catch_up"))
    _await_termination(query, query.stop)


def _await_termination(query: StreamingQuery, stop: Callable[[], None]) -> None:
    """Block until the query terminates or a shutdown signal is received, then call ``stop``."""
    shutdown = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: shutdown.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not shutdown.is_set() and not query.awaitTermination(1):
            continue
    finally:
        stop()
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


JOBS = (
    watch,
    stream_records,
    stream_pointers,
    stream_enrich,
    stream_score,
    stream_stamp,
    stream_events,
    stream_orders,
    stream_activity,
)
