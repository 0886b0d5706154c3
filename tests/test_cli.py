"""End-to-end tests for CLI jobs, using the bundled example configs and synthetic feed files."""

import json
import os
import re
import signal
import threading
from pathlib import Path

import pytest
from pyarrow import parquet

from recordflow.cli.main import JOBS, main, run_job
from recordflow.config import ConfigError
from recordflow.jobs.line_cache import PersistentLineCache
from recordflow.jobs.positions import PositionsTable
from recordflow.jobs.reference_store import ReferenceStore, TradingLinesTable
from recordflow.sources.tables import Table
from recordflow.streaming.events import OrderStates
from tests.helpers import (
    get_data_dir,
    make_delivery,
    event_id,
    collect_sorted_rows,
    table,
)

PROJECT_ROOT = Path(__file__).parents[1]
TRADES_PATH = "/data/trade_feed.parquet"
LATEST_PER_CUSTOMER = {
    "mode": "unfiltered",
    "processors": [],
    "key": ["customer_id"],
    "version": ["record_id"],
}
SAVED_SEARCHES = {
    "index_name": "customers",
    "index_mappings": "/data/index_mappings.parquet",
    "search_filters": "/data/search_filters.parquet",
}


class CliRunner:
    """Run jobs with ``/data`` mapped to the smallest dataset and ``/warehouse`` to a temporary directory."""

    def __init__(self, spark, warehouse: Path):
        self.spark = spark
        self.warehouse = warehouse

    def localised(self, text: str) -> str:
        base_dirs = {"data": get_data_dir("sf0.001"), "warehouse": self.warehouse}
        return re.sub(
            '"/(data|warehouse)', lambda match: f'"{base_dirs[match[1]]}', text
        )

    def run(self, job: str, example: str | None = None, **overrides) -> None:
        config = (
            json.loads((PROJECT_ROOT / f"examples/{example}.json").read_text())
            if example
            else {}
        )
        run_job(
            self.spark, job, json.loads(self.localised(json.dumps(config | overrides)))
        )

    def result(self, job: str, example: str | None = None, **overrides):
        self.run(job, example, **overrides, output=f"/warehouse/{job}")
        return self.spark.read.parquet(self.path(job))

    def path(self, name: str) -> str:
        return str(self.warehouse / name)


@pytest.fixture
def shell(spark, tmp_path):
    return CliRunner(spark, tmp_path)


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    """Build the reference data store, train a model, and return config entries with their paths."""
    runner = CliRunner(spark, tmp_path_factory.mktemp("prepared"))
    runner.run("build-reference-data", "build-reference-data")
    runner.run("train-fail-model", input=TRADES_PATH, model="/warehouse/model")
    return {
        "reference_data": runner.path("reference-data"),
        "model": runner.path("model"),
    }


def test_readme_lists_all_jobs_and_example_runs(shell, monkeypatch):
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [job for job in JOBS if f"`{job}`" not in readme] == []
    monkeypatch.setattr("recordflow.session.build_session", lambda _: shell.spark)
    namespace = {}
    exec(
        shell.localised(re.search("```python(.*?)```", readme, re.DOTALL)[1]), namespace
    )
    assert not any(
        namespace[name].isEmpty() for name in ("customers", "trades", "events")
    )


def test_published_feeds_are_loaded_and_reconciled(shell):
    shell.run("ingest", "ingest")
    feeds_dir = shell.warehouse / "feeds"
    (feeds_dir / "positions/inbox/a.txt").write_text(
        "HDR 2025276\naccount|alt_a|quantity|market_value\nAC0000001|a|5|\nTRL 1"
    )
    (feeds_dir / "confirmations/inbox/b.csv").write_text(
        "HEAD 2025276\ntrade_id,instrument_ref,side,quantity,price,settle_date\nbad\n-7,a,BUY,1,2.5,2025-10-06\nFOOT 2"
    )
    shell.run("ingest", "ingest")
    shell.run("build-reference-data", "build-reference-data")

    shell.run(
        "load-positions",
        "ingest",
        reference_data="/warehouse/reference-data",
        output="/warehouse/positions",
    )
    assert collect_sorted_rows(
        PositionsTable(shell.spark, shell.path("positions")).read(),
        "account",
        "quantity",
    ) == [("AC0000001", 5)]
    confirmed_df = shell.result("reconcile", "ingest", input=TRADES_PATH).filter(
        "status != 'unconfirmed'"
    )
    assert collect_sorted_rows(confirmed_df, "trade_id", "status", "row_no") == [
        (-7, "unknown_trade", 2)
    ]
    unmatched_df = shell.result("match-confirmations", "ingest", input=TRADES_PATH)
    assert collect_sorted_rows(unmatched_df, "stated_trade_id", "status") == [
        (-7, "unmatched")
    ]


def test_records_are_mapped_and_searched(shell):
    assert "name" in shell.result("map-records", "map-records").columns
    assert Table(shell.spark, shell.path("mapping-log")).read().count() == 6
    assert (
        shell.result("run-chain", "run-chain").count()
        == shell.result("extract", "run-chain").count()
        > 0
    )
    segments = set(
        collect_sorted_rows(shell.result("search-records", "search-records"), "segment")
    )
    assert segments and segments <= {("Retail",), ("Pension, Public",)}


def test_downstream_jobs_use_reference_data(shell):
    shell.run("build-reference-data", "build-reference-data")
    assert ("resolved",) in collect_sorted_rows(
        shell.result("enrich-trades", "build-reference-data", input=TRADES_PATH),
        "status",
    )

    shell.run(
        "sync-cache",
        "build-reference-data",
        input="/data/cache_hashes.parquet",
        output="/warehouse/cache",
    )
    assert not PersistentLineCache(shell.spark, shell.path("cache")).read().isEmpty()

    shell.run("load-sheets", "build-reference-data", output="/warehouse/lines")
    reference_store = ReferenceStore(shell.spark, shell.path("reference-data"))
    assert collect_sorted_rows(
        TradingLinesTable(shell.spark, shell.path("lines")).read()
    ) == collect_sorted_rows(reference_store.lines())

    shell.run(
        "export-reference-data", "build-reference-data", output="/warehouse/export"
    )
    assert (
        shell.spark.read.json(shell.path("export/documents")).count()
        == reference_store.records().count()
    )


def test_netted_trades_are_aggregated_in_single_currency(shell, prepared):
    shell.run("net-trades", input=TRADES_PATH, output="/warehouse/cleared", **prepared)
    funding_df = shell.result(
        "plan-funding",
        input="/warehouse/cleared/obligations",
        rates="/data/exchange_rates.parquet",
    )
    assert not funding_df.filter("to_pay > 0").isEmpty()


def test_models_are_trained_and_applied(shell, prepared):
    scored_df = shell.result("score-fails", input=TRADES_PATH, **prepared)
    assert all(
        0 < probability < 1
        for (probability,) in collect_sorted_rows(scored_df, "fail_probability")
    )
    forecast_df = shell.result(
        "forecast-volume", input=TRADES_PATH, last_day="2025-03-02", horizon_days=2
    )
    assert set(collect_sorted_rows(forecast_df, "string(trade_date)")) == {
        ("2025-03-03",),
        ("2025-03-04",),
    }


def test_ingested_events_support_range_queries(shell):
    deliveries_df = shell.spark.read.parquet(
        f"{get_data_dir('sf0.001')}/queue_deliveries.parquet"
    )
    deliveries_df.write.parquet(shell.path("landing/deliveries"))
    shell.run("stream-events", "stream-events")
    rows = collect_sorted_rows(
        shell.result("read-events", "read-events"),
        "hlc_id",
        "event_position",
        "publisher_code",
    )
    assert rows and [row[1:] for row in rows] == [
        (position, "000A") for position in range(1, len(rows) + 1)
    ]
    ranked_df = shell.result(
        "prioritise-events", "read-events", hosts="/data/publisher_hosts.parquet"
    )
    assert {row[:1] for row in rows} < set(collect_sorted_rows(ranked_df, "hlc_id"))


@pytest.mark.parametrize(
    ("job", "source", "settings"),
    [
        ("merge-records", "customer_records", LATEST_PER_CUSTOMER),
        ("build-catalog", "index_mappings", {}),
        ("count-searches", "customer_records", SAVED_SEARCHES),
        ("enrich-from-cache", "trade_feed", {"cache": "/data/cache_hashes.parquet"}),
        ("stamp-events", "publisher_events", {}),
        ("load-events", "queue_deliveries", {"event_store": "/warehouse/out"}),
        ("detect-anomalies", "trade_feed", {"threshold": 3}),
        ("settlement-risk", "trade_feed", {"stress": 0.95}),
        ("stream-records", "customer_records", {"mappings": []}),
        ("stream-pointers", "instrument_sheet", {}),
        ("stream-enrich", "trade_feed", {"period": "month"}),
        ("stream-score", "trade_feed", {"period": "month"}),
        ("stream-stamp", "publisher_events", {}),
        ("stream-activity", "queue_deliveries", {}),
    ],
)
def test_job_writes_rows_to_output_path(shell, prepared, job, source, settings):
    shell.spark.read.parquet(
        f"{get_data_dir('sf0.001')}/{source}.parquet"
    ).write.parquet(shell.path("in"))
    paths = {
        "input": "/warehouse/in",
        "output": "/warehouse/out",
        "checkpoint": "/warehouse/checkpoint",
    }
    shell.run(job, **paths, **prepared, **settings, catch_up=True)
    assert (
        sum(
            parquet.read_metadata(file).num_rows
            for file in (shell.warehouse / "out").rglob("*.parquet")
        )
        > 0
    )


def test_sigterm_stops_streaming_query(shell, monkeypatch):
    table(
        shell.spark, "queue_deliveries", [make_delivery(1, event_id(1), order_ref="A")]
    ).write.parquet(shell.path("in"))
    original_add = OrderStates.add
    handler_registered = threading.Event()
    original_signal = signal.signal

    def register_handler(signum, handler):
        previous_handler = original_signal(signum, handler)
        if signum == signal.SIGTERM:
            handler_registered.set()
        return previous_handler

    def add_and_signal(*args):
        original_add(*args)
        assert handler_registered.wait(timeout=300)
        os.kill(os.getpid(), signal.SIGTERM)

    monkeypatch.setattr(signal, "signal", register_handler)
    monkeypatch.setattr(OrderStates, "add", add_and_signal)
    shell.run(
        "stream-orders",
        input="/warehouse/in",
        output="/warehouse/orders",
        checkpoint="/warehouse/checkpoint",
    )
    assert shell.spark.streams.active == []
    assert collect_sorted_rows(
        OrderStates(shell.spark, shell.path("orders")).read(), "order_ref"
    ) == [("A",)]


def test_predefined_queries_run_by_name(shell):
    assert (
        "clock_ms"
        in shell.result("query", data="/data", query="events.timestamp_ties").columns
    )


@pytest.mark.parametrize(
    ("job", "settings", "message"),
    [
        ("query", {"query": "nothing"}, "Unknown query"),
        ("stamp-events", {}, "'input'"),
        ("read-events", {"start": "last night"}, "'start'"),
    ],
)
def test_config_error_identifies_invalid_setting(shell, job, settings, message):
    with pytest.raises(ConfigError, match=message):
        shell.run(job, **settings)


def test_missing_config_file_is_reported(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["ingest", str(tmp_path / "absent.json")])
    assert "absent.json" in capsys.readouterr().err
