"""Batch jobs. Each docstring is the job's help text, with its settings in parentheses."""

import importlib
from datetime import date, datetime

from pyspark.ml import PipelineModel

from recordflow.cli.run import Run
from recordflow.config import ConfigError, required
from recordflow.jobs import event_store, line_cache, mapping
from recordflow.jobs.catalog import write_catalog
from recordflow.jobs.clearing import clear_trades
from recordflow.jobs.inspection import log_dispositions
from recordflow.jobs.positions import PositionsTable
from recordflow.jobs.published import read_published_confirmations
from recordflow.jobs.reference_store import (
    TradingLinesTable,
    export_hashes,
    export_json,
)
from recordflow.models import anomalies, fails, matching, risk, volume
from recordflow.operators import reconciliation
from recordflow.operators.deliveries import with_event_position, rank_by_priority
from recordflow.operators.rates import compute_funding_requirements
from recordflow.operators.saved_searches import count_saved_search_matches
from recordflow.operators.search import SearchFilter, search


def ingest(ctx: Run) -> None:
    """Ingest pending files from the inboxes (sources, root, store, [max_files])."""
    log_dispositions(ctx.ingestion().run_backlog())


def retry_uploads(ctx: Run) -> None:
    """Retry publishing files whose upload failed (same as ingest)."""
    log_dispositions(ctx.ingestion().retry_failed())


def load_positions(ctx: Run) -> None:
    """Load newly published position files into a typed table (same as ingest, plus reference_data, output)."""
    ingestion = ctx.ingestion()
    positions = PositionsTable(ctx.spark, ctx["output"])
    positions.load(
        ingestion,
        positions.not_loaded(ingestion.ledger()),
        ctx.reference_data().lines(),
    )


def extract(ctx: Run) -> None:
    """Extract a full table or a subset of it (input, output, mode, [criteria])."""
    mapping.extract(ctx.table(), ctx.config, ctx["output"])


def map_records(ctx: Run) -> None:
    """Apply mapping rules to a table (input, output, mappings, [id], [strict], [log with run_id])."""
    if "log" in ctx.config:
        mapping.log_mapping_audit(ctx.table(), ctx.config, ctx["log"], ctx["run_id"])
    mapping.map_records(ctx.table(), ctx.config, ctx["output"])


def run_chain(ctx: Run) -> None:
    """Filter a table and apply a processor chain (input, output, mode, [criteria], processors)."""
    mapping.run_chain(ctx.table(), ctx.config, ctx["output"])


def merge_records(ctx: Run) -> None:
    """Upsert processed records, keeping the latest version per key (same as run-chain, plus key, version)."""
    mapping.LatestRecordsTable(
        ctx.spark, ctx["output"], ctx["key"], ctx["version"]
    ).merge(ctx.table(), ctx.config)


def build_catalog(ctx: Run) -> None:
    """Flatten index mappings into the field catalog (input, output)."""
    write_catalog(ctx.table(), ctx["output"])


def search_records(ctx: Run) -> None:
    """Write the records that match typed filters (input, output, index_mappings, index_name, filters)."""
    filters = [
        SearchFilter(
            required(spec, "path"), spec.get("raw_value"), spec.get("comparison")
        )
        for spec in ctx["filters"]
    ]
    ctx.write(
        search(ctx.table(), ctx.table("index_mappings"), ctx["index_name"], filters)
    )


def count_searches(ctx: Run) -> None:
    """Count matches for an index's saved searches (input, output, index_mappings, index_name, search_filters)."""
    filters = ctx.table("search_filters")
    mappings = ctx.table("index_mappings")
    ctx.write(
        count_saved_search_matches(ctx.table(), filters, mappings, ctx["index_name"])
    )


def build_reference_data(ctx: Run) -> None:
    """Build trading lines, records and pointers from instrument sheets (input, reference_data)."""
    ctx.reference_data().build(ctx.table())


def load_sheets(ctx: Run) -> None:
    """Merge full instrument sheets into a table of current trading lines (input, output)."""
    TradingLinesTable(ctx.spark, ctx["output"]).load(ctx.table())


def export_reference_data(ctx: Run) -> None:
    """Export the canonical records as cache rows and as JSON documents (reference_data, output)."""
    records = ctx.reference_data().records()
    export_hashes(records, f"{ctx['output']}/hashes")
    export_json(records, f"{ctx['output']}/documents")


def sync_cache(ctx: Run) -> None:
    """Sync a persistent line cache with reference data (reference_data, output, [input: initial dump], [buckets])."""
    cache = line_cache.PersistentLineCache(
        ctx.spark, ctx["output"], **ctx.optional("buckets")
    )
    if "input" in ctx.config:
        cache.load(ctx.table())
    cache.synchronise(ctx.reference_data().lines())


def enrich_trades(ctx: Run) -> None:
    """Enrich trades with security reference data (input, output, reference_data)."""
    ctx.write(ctx.reference_data().enrich(ctx.table().distinct()))


def enrich_from_cache(ctx: Run) -> None:
    """Join trades to cached trading lines (input, output, and cache: a dump, or stored_cache and [buckets])."""
    if "stored_cache" in ctx.config:
        ctx.write(
            line_cache.PersistentLineCache(
                ctx.spark, ctx["stored_cache"], **ctx.optional("buckets")
            ).enrich(ctx.table())
        )
    else:
        line_cache.enrich_from_cache(ctx.table(), ctx.table("cache"), ctx["output"])


def net_trades(ctx: Run) -> None:
    """Net trades into settlement obligations and quarantine invalid trades (input, output, reference_data)."""
    clear_trades(ctx.table(), ctx.reference_data().lines(), ctx["output"])


def plan_funding(ctx: Run) -> None:
    """Sum the obligations from net-trades in the reporting currency (input, output, rates, [max_age_days])."""
    ctx.write(
        compute_funding_requirements(
            ctx.table(), ctx.table("rates"), **ctx.optional("max_age_days")
        )
    )


def reconcile(ctx: Run) -> None:
    """Reconcile trades against published confirmations (same as ingest, plus input, output)."""
    ctx.write(
        reconciliation.reconcile(
            ctx.table(), read_published_confirmations(ctx.ingestion())
        )
    )


def match_confirmations(ctx: Run) -> None:
    """Match confirmations that lack a usable ID to trades (same as reconcile, plus [min_confidence])."""
    confirmations = read_published_confirmations(ctx.ingestion())
    ctx.write(
        matching.match_confirmations(
            ctx.table(), confirmations, **ctx.optional("min_confidence")
        )
    )


def stamp_events(ctx: Run) -> None:
    """Assign hybrid logical clock IDs to events (input, output)."""
    event_store.stamp_events(ctx.table(), ctx["output"])


def load_events(ctx: Run) -> None:
    """Load live, replayed or backfilled deliveries into an event store (input, event_store)."""
    event_store.EventStore(ctx.spark, ctx["event_store"]).load(ctx.table())


def read_events(ctx: Run) -> None:
    """Export stored events with sequence numbers (event_store, output, [start], [end], [publisher])."""
    bounds = {
        key: ctx.parsed(key, datetime.fromisoformat)
        for key in ctx.optional("start", "end")
    }
    events = event_store.EventStore(ctx.spark, ctx["event_store"]).read(
        **bounds, **ctx.optional("publisher")
    )
    ctx.write(with_event_position(events))


def prioritise_events(ctx: Run) -> None:
    """Rank stored events using publisher priority (event_store, hosts, output, [region_weights])."""
    events = event_store.EventStore(ctx.spark, ctx["event_store"]).read()
    ctx.write(
        rank_by_priority(events, ctx.table("hosts"), **ctx.optional("region_weights"))
    )


def train_fail_model(ctx: Run) -> None:
    """Train a settlement failure model on settled trades (input, model)."""
    fails.train_fail_model(ctx.table()).save(ctx["model"])


def score_fails(ctx: Run) -> None:
    """Predict the settlement failure probability of each trade (input, output, model)."""
    ctx.write(
        fails.with_fail_probability(
            ctx.table().distinct(), PipelineModel.load(ctx["model"])
        )
    )


def forecast_volume(ctx: Run) -> None:
    """Forecast daily trade volume per currency (input, output, last_day, horizon_days)."""
    ctx.write(
        volume.forecast_volume(
            ctx.table(), ctx.parsed("last_day", date.fromisoformat), ctx["horizon_days"]
        )
    )


def detect_anomalies(ctx: Run) -> None:
    """Detect trades with an anomalous price or size (input, output, reference_data, [threshold])."""
    ctx.write(
        anomalies.anomalous_trades(
            ctx.table(), ctx.reference_data().lines(), **ctx.optional("threshold")
        )
    )


def settlement_risk(ctx: Run) -> None:
    """Estimate the loss on open trades (input, output, reference_data, [replace_days], [stress], [as_of])."""
    settings = ctx.optional("replace_days", "stress")
    as_of = ctx.parsed("as_of", date.fromisoformat) if "as_of" in ctx.config else None
    ctx.write(
        risk.settlement_risk(
            ctx.table(), ctx.reference_data().lines(), as_of=as_of, **settings
        )
    )


def query(ctx: Run) -> None:
    """Write the result of a predefined query, such as events.clock_skew_report (query, data, output)."""
    module, _, name = ctx["query"].rpartition(".")
    try:
        query_fn = getattr(importlib.import_module(f"recordflow.plans.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ConfigError(f"Unknown query '{ctx['query']}'") from error
    ctx.write(query_fn(ctx.spark, ctx["data"]))


JOBS = (
    ingest,
    retry_uploads,
    load_positions,
    extract,
    map_records,
    run_chain,
    merge_records,
    build_catalog,
    search_records,
    count_searches,
    build_reference_data,
    load_sheets,
    export_reference_data,
    sync_cache,
    enrich_trades,
    enrich_from_cache,
    net_trades,
    plan_funding,
    reconcile,
    match_confirmations,
    stamp_events,
    load_events,
    read_events,
    prioritise_events,
    train_fail_model,
    score_fails,
    forecast_volume,
    detect_anomalies,
    settlement_risk,
    query,
)
