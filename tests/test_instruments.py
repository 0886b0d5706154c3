import json
import random
from datetime import datetime

import pytest

from recordflow.jobs import reference_store
from recordflow.jobs.line_cache import PersistentLineCache
from recordflow.jobs.reference_store import ReferenceStore, TradingLinesTable
from recordflow.operators import cache, exports, lookups, records, trade_reports
from recordflow.operators.components import connected_components
from recordflow.operators.restatements import build_line_history
from recordflow.operators.sheets import current_lines, fill_down
from recordflow.sources.workspace import materialize
from tests.helpers import collect_sorted_rows, make_sheets, table

EXISTING_INSTRUMENTS = [
    ("E1", "I1", "a1", "b1", "L1"),
    (None, None, "a2", "b2", "L2"),
    ("E2", None, "shared", None, "L3"),
]
NEW = [
    ("E1", " ", "a1", "b1", "L1"),
    ("", "I9", "", "", "L4"),
    (None, None, "shared", 'b"é', "L5"),
]


@pytest.fixture(scope="module")
def lines(spark):
    latest_sheet = [("E3", None, None, None, "L6"), ("E2", "I2")]
    return materialize(
        current_lines(
            make_sheets(spark, {1: EXISTING_INSTRUMENTS, 2: NEW, 3: latest_sheet})
        )
    )


def test_forward_fill_does_not_cross_blocks_or_sheets(spark, short_stretches):
    first_sheet = [
        (None, "stray"),
        ("", ""),
        ("E1", " I1 "),
        *[(" \t", None)] * 6,
        ("E2", ""),
        *[(None, None)] * 4,
    ]
    filled_rows = collect_sorted_rows(
        fill_down(make_sheets(spark, {1: first_sheet, 2: [(None, None)]})),
        "sheet_id",
        "row_no",
        "entity_id",
        "isin",
    )
    expected = (
        [(None, "stray")] * 2
        + [("E1", " I1 ")] * 7
        + [("E2", None)] * 5
        + [(None, None)]
    )
    assert [row[2:] for row in filled_rows] == expected


def test_newer_sheet_restates_only_entities_with_trading_lines(lines):
    expected = [("E1", "L1"), ("E1", "L4"), ("E1", "L5"), ("E2", "L3"), ("E3", "L6")]
    assert collect_sorted_rows(lines, "entity_id", "line_id") == expected


def test_loads_are_idempotent_and_order_independent(spark, tmp_path):
    for batch in (
        {2: NEW},
        {1: EXISTING_INSTRUMENTS},
        {2: NEW},
        {1: EXISTING_INSTRUMENTS},
    ):
        TradingLinesTable(spark, str(tmp_path)).load(make_sheets(spark, batch))
    assert collect_sorted_rows(
        TradingLinesTable(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(
        current_lines(make_sheets(spark, {1: EXISTING_INSTRUMENTS, 2: NEW}))
    )


def test_history_records_changes_per_restatement(spark, short_stretches):
    history_df = build_line_history(
        make_sheets(spark, {1: EXISTING_INSTRUMENTS, 20: NEW, 21: NEW})
    )
    assert collect_sorted_rows(history_df) == [
        ("E1", "L1", 20, 1, "changed", "isin"),
        ("E1", "L2", 20, 1, "removed", None),
        ("E1", "L4", 20, 1, "added", None),
        ("E1", "L5", 20, 1, "added", None),
    ]


def test_id_shared_by_two_entities_is_ambiguous(lines):
    pointers_df = records.reverse_pointers(lines).filter("scheme = 'alt_a'")
    assert collect_sorted_rows(
        pointers_df, "pointer_key", "entity_id", "ambiguous"
    ) == [
        ("alt_a:a1", "E1", False),
        ("alt_a:shared", None, True),
    ]


def test_json_documents_omit_nulls_and_keep_empty_collections(lines):
    documents = dict(
        collect_sorted_rows(
            exports.to_json_documents(records.build_full_records(lines))
        )
    )
    assert (
        documents["E3"]
        == '{"sedol":[],"alt_a_ids":[],"alt_b_ids":[],"alt_a_market_map":{},"alt_b_market_map":{}}'
    )
    assert '"b\\"é":{"alt_a":"shared","trading_line_ids":["L5"]}' in documents["E1"]
    e1_document = json.loads(documents["E1"])
    assert (e1_document["isin"], e1_document["alt_a_market_map"]["a1"]) == (
        "I9",
        {"alt_b": "b1", "trading_line_ids": ["L1", "L4"]},
    )


def test_lines_round_trip_through_cache(lines):
    fetched_df = cache.fetch_hashes(
        cache.lines_to_cache_rows(lines), cache.get_line_cache_keys(lines)
    )
    assert collect_sorted_rows(fetched_df, *cache.LINE_FIELDS) == collect_sorted_rows(
        lines, *cache.LINE_FIELDS
    )


def test_cache_sync_is_idempotent_and_preserves_unmanaged_fields(
    spark, lines, tmp_path
):
    unmanaged_rows = [
        ("lock:entity:E1:tl:L1", "alt_a", "x"),
        ("entity:E1:tl:L2", "Market", "x"),
    ]
    stale_rows = [
        ("entity:E1:tl:L1", "alt_a", ""),
        ("entity:E1:tl:L1", "market", "x"),
        ("entity:E1:tl:L2", "alt_a", "a2"),
    ]
    line_cache = PersistentLineCache(spark, str(tmp_path))
    line_cache.load(table(spark, "cache_hashes", unmanaged_rows + stale_rows))
    assert set(collect_sorted_rows(line_cache.synchronise(lines), "action")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert collect_sorted_rows(line_cache.read()) == sorted(
        unmanaged_rows + collect_sorted_rows(cache.lines_to_cache_rows(lines))
    )
    assert line_cache.synchronise(lines).collect() == []


def test_stored_index_stays_consistent_when_changes_are_reapplied(
    spark, lines, tmp_path
):
    stale_rows = [
        ("entity:E1:tl:L1", "alt_a", ""),
        ("entity:E1:tl:L2", "alt_a", "a1"),
        ("lock:E1", "alt_a", "a1"),
    ]
    line_cache = PersistentLineCache(spark, str(tmp_path), buckets=4)
    ids_df = table(spark, "alt_a string", [("a1",), ("",), (None,)])
    line_cache.load(table(spark, "cache_hashes", stale_rows))
    assert collect_sorted_rows(line_cache.fetch(ids_df), "alt_a", "cache_key") == [
        ("", stale_rows[0][0]),
        ("a1", stale_rows[1][0]),
    ]
    line_cache.apply(line_cache.synchronise(lines))
    assert collect_sorted_rows(line_cache.index()) == collect_sorted_rows(
        cache.build_reverse_index(line_cache.read())
    )
    assert collect_sorted_rows(line_cache.fetch(ids_df), "alt_a", "line_id") == [
        ("a1", "L1"),
        ("a1", "L4"),
    ]
    feed_df = table(spark, "trade_feed", [(1, "alt_a", "a1"), (2, "alt_a", "")])
    assert collect_sorted_rows(line_cache.enrich(feed_df), "trade_id", "line_id") == [
        (1, "L1"),
        (1, "L4"),
        (2, None),
    ]


def test_store_rebuild_is_atomic(spark, tmp_path, monkeypatch):
    def crash(_):
        raise InterruptedError

    def get_entity_ids():
        dfs = (store.lines(), store.records(), store.pointers())
        return [
            {entity_id for (entity_id,) in collect_sorted_rows(df, "entity_id")}
            for df in dfs
        ]

    store = ReferenceStore(spark, str(tmp_path))
    store.build(make_sheets(spark, {1: EXISTING_INSTRUMENTS}))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(reference_store, "reverse_pointers", crash)
        store.build(make_sheets(spark, {2: NEW}))
    assert get_entity_ids() == [{"E1", "E2"}] * 3
    assert store.unused_folders() == []
    store.build(make_sheets(spark, {2: NEW}))
    assert get_entity_ids() == [{"E1"}] * 3
    assert store.unused_folders() == sorted(map(str, tmp_path.iterdir()))[:2]


def test_assigns_one_resolution_status_per_trade(spark, lines):
    cases = {
        ("entity", "E3"): "resolved",
        ("alt_a", "a1"): "resolved",
        ("alt_b", "a1"): "unknown",
        ("alt_a", "a2"): "unknown",
        ("alt_a", None): "unknown",
        ("alt_a", "shared"): "ambiguous",
        ("isin", "I9"): "bad_scheme",
        (None, "a1"): "bad_scheme",
    }
    schema = "trade_id bigint, id_scheme string, instrument_ref string, received_at timestamp_ntz"
    feed_df = table(
        spark,
        schema,
        [(index, *case, datetime(2025, 1, 1)) for index, case in enumerate(cases)] * 2,
    )
    resolved_df = lookups.with_entity(
        feed_df.distinct(), lookups.build_security_index(lines)
    )
    assert [
        status for _, status in collect_sorted_rows(resolved_df, "trade_id", "status")
    ] == list(cases.values())
    unresolved_df = trade_reports.find_unresolved_identifiers(
        feed_df, lines, make_sheets(spark, {1: EXISTING_INSTRUMENTS, 2: NEW})
    )
    assert collect_sorted_rows(
        unresolved_df, "instrument_ref", "cause", "trade_count"
    ) == [
        ("a1", "unknown", 1),
        ("a2", "retired", 1),
        ("shared", "ambiguous", 1),
    ]


@pytest.mark.parametrize(
    "shape", ["sorted chain", "shuffled chain", "hub and strays", "none"]
)
@pytest.mark.parametrize("links_in_memory", [3, 1000])
def test_connected_components_match_naive_union_find(
    spark, monkeypatch, shape, links_in_memory
):
    monkeypatch.setattr(
        "recordflow.operators.components.LINKS_IN_MEMORY", links_in_memory
    )
    rng = random.Random(4)
    nodes = list(range(300)) if shape == "sorted chain" else rng.sample(range(300), 300)
    edges = {
        "hub and strays": [
            *((299, node) for node in nodes[:100]),
            *(tuple(rng.choices(nodes, k=2)) for _ in range(120)),
        ],
        "none": [(1, 1)],
    }.get(shape, list(zip(nodes, nodes[1:])))
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "one int, other int", edges))
        )
        == expected
    )
