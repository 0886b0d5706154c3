"""Test the built-in queries against their reference DuckDB SQL definitions."""

import math

import pytest

from recordflow.plans import (
    catalog,
    catalog_sql,
    events,
    events_sql,
    feeds,
    feeds_sql,
    filters,
    filters_sql,
    instruments,
    instruments_sql,
    mapping,
    mapping_sql,
    trades,
    trades_sql,
)
from recordflow.sources.workspace import materialize
from tests.helpers import assert_matches_sql, get_physical_plan, run_sql

SQL_DEFINITIONS = {
    mapping.map_customer_records: mapping_sql.MAP_CUSTOMER_RECORDS,
    mapping.run_processor_chain: mapping_sql.RUN_PROCESSOR_CHAIN,
    mapping.map_incremental_upsert: mapping_sql.MAP_INCREMENTAL_UPSERT,
    mapping.audit_mapping_run: mapping_sql.AUDIT_MAPPING_RUN,
    mapping.map_fan_out: mapping_sql.MAP_FAN_OUT,
    mapping.map_typed_constants: mapping_sql.MAP_TYPED_CONSTANTS,
    mapping.map_nested_upsert: mapping_sql.MAP_NESTED_UPSERT,
    mapping.map_conflicting_targets: mapping_sql.MAP_CONFLICTING_TARGETS,
    mapping.map_skip_invalid: mapping_sql.MAP_SKIP_INVALID,
    mapping.map_strict_chained: mapping_sql.MAP_STRICT_CHAINED,
    mapping.transform_clean_text: mapping_sql.TRANSFORM_CLEAN_TEXT,
    mapping.transform_reshape_text: mapping_sql.TRANSFORM_RESHAPE_TEXT,
    mapping.transform_numbers: mapping_sql.TRANSFORM_NUMBERS,
    mapping.transform_format_dates: mapping_sql.TRANSFORM_FORMAT_DATES,
    mapping.transform_parse_dates: mapping_sql.TRANSFORM_PARSE_DATES,
    mapping.transform_null_fallbacks: mapping_sql.TRANSFORM_NULL_FALLBACKS,
    filters.extract_by_run_mode: filters_sql.EXTRACT_BY_RUN_MODE,
    filters.filter_before: filters_sql.FILTER_BEFORE,
    filters.filter_after: filters_sql.FILTER_AFTER,
    filters.filter_between: filters_sql.FILTER_BETWEEN,
    filters.filter_term: filters_sql.FILTER_TERM,
    filters.filter_terms: filters_sql.FILTER_TERMS,
    filters.filter_numeric: filters_sql.FILTER_NUMERIC,
    filters.filter_date_range: filters_sql.FILTER_DATE_RANGE,
    catalog.build_field_catalog: catalog_sql.BUILD_FIELD_CATALOG,
    catalog.catalog_with_containers: catalog_sql.CATALOG_WITH_CONTAINERS,
    catalog.catalog_multi_fields: catalog_sql.CATALOG_MULTI_FIELDS,
    catalog.catalog_version_drift: catalog_sql.CATALOG_VERSION_DRIFT,
    catalog.catalog_type_conflicts: catalog_sql.CATALOG_TYPE_CONFLICTS,
    catalog.lookup_field_types: catalog_sql.LOOKUP_FIELD_TYPES,
    catalog.validate_search_filters: catalog_sql.VALIDATE_SEARCH_FILTERS,
    catalog.run_saved_searches: catalog_sql.RUN_SAVED_SEARCHES,
    catalog.search_by_catalog: catalog_sql.SEARCH_BY_CATALOG,
    feeds.inbox_candidates: feeds_sql.INBOX_CANDIDATES,
    feeds.file_verdicts: feeds_sql.FILE_VERDICTS,
    feeds.reject_reports: feeds_sql.REJECT_REPORTS,
    feeds.row_errors: feeds_sql.ROW_ERRORS,
    feeds.clean_rows: feeds_sql.CLEAN_ROWS,
    feeds.feed_quality_report: feeds_sql.FEED_QUALITY_REPORT,
    feeds.find_resent_files: feeds_sql.FIND_RESENT_FILES,
    instruments.sheet_fill_down: instruments_sql.SHEET_FILL_DOWN,
    instruments.upsert_trading_lines: instruments_sql.UPSERT_TRADING_LINES,
    instruments.build_reference_store: instruments_sql.BUILD_REFERENCE_STORE,
    instruments.listing_maps: instruments_sql.LISTING_MAPS,
    instruments.reverse_pointers: instruments_sql.REVERSE_POINTERS,
    instruments.export_entity_hashes: instruments_sql.EXPORT_ENTITY_HASHES,
    instruments.export_canonical_json: instruments_sql.EXPORT_CANONICAL_JSON,
    instruments.export_line_hashes: instruments_sql.EXPORT_LINE_HASHES,
    instruments.fetch_line_hashes: instruments_sql.FETCH_LINE_HASHES,
    instruments.sync_line_cache: instruments_sql.SYNC_LINE_CACHE,
    instruments.maintain_line_index: instruments_sql.MAINTAIN_LINE_INDEX,
    instruments.consolidate_identifiers: instruments_sql.CONSOLIDATE_IDENTIFIERS,
    instruments.trading_line_history: instruments_sql.TRADING_LINE_HISTORY,
    trades.lookup_by_entity: trades_sql.LOOKUP_BY_ENTITY,
    trades.lookup_by_alt_id: trades_sql.LOOKUP_BY_ALT_ID,
    trades.lookup_listing: trades_sql.LOOKUP_LISTING,
    trades.enrich_feed_from_cache: trades_sql.ENRICH_FEED_FROM_CACHE,
    trades.enrich_trading_lines: trades_sql.ENRICH_TRADING_LINES,
    trades.unresolved_identifiers: trades_sql.UNRESOLVED_IDENTIFIERS,
    trades.market_turnover_report: trades_sql.MARKET_TURNOVER_REPORT,
    trades.reconcile_confirmations: trades_sql.RECONCILE_CONFIRMATIONS,
    trades.net_settlement_obligations: trades_sql.NET_SETTLEMENT_OBLIGATIONS,
    trades.settlement_funding_report: trades_sql.SETTLEMENT_FUNDING_REPORT,
    trades.settlement_fails_report: trades_sql.SETTLEMENT_FAILS_REPORT,
    trades.value_positions: trades_sql.VALUE_POSITIONS,
    events.stamp_publisher_events: events_sql.STAMP_PUBLISHER_EVENTS,
    events.assign_ulids: events_sql.ASSIGN_ULIDS,
    events.derive_publisher_ids: events_sql.DERIVE_PUBLISHER_IDS,
    events.timestamp_ties: events_sql.TIMESTAMP_TIES,
    events.clock_skew_report: events_sql.CLOCK_SKEW_REPORT,
    events.decode_event_ids: events_sql.DECODE_EVENT_IDS,
    events.priority_event_order: events_sql.PRIORITY_EVENT_ORDER,
    events.load_event_store: events_sql.LOAD_EVENT_STORE,
    events.events_in_time_range: events_sql.EVENTS_IN_TIME_RANGE,
    events.events_by_publisher: events_sql.EVENTS_BY_PUBLISHER,
    events.events_publisher_range: events_sql.EVENTS_PUBLISHER_RANGE,
    events.merge_replayed_events: events_sql.MERGE_REPLAYED_EVENTS,
    events.out_of_order_report: events_sql.OUT_OF_ORDER_REPORT,
    events.order_timelines: events_sql.ORDER_TIMELINES,
}

# Columns whose exact values the SQL doesn't define, each with a predicate to check instead.
PRUNABLE_COLUMNS = {
    feeds.reject_reports: ("message", "message != ''"),
    feeds.row_errors: ("message", "message != ''"),
    events.stamp_publisher_events: (
        "hlc_id",
        "hlc_id RLIKE concat('^', id_prefix, '-[0-9A-F]{12}$')",
    ),
    events.assign_ulids: (
        "ulid",
        "ulid RLIKE concat('^', time_prefix, '[0-9A-HJKMNP-TV-Z]{16}$')",
    ),
}

# Physical operators that process every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, data_dir, written_plans, query):
    result = query(spark, data_dir)
    plan = "\n".join([*written_plans, get_physical_plan(result)])
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
    if query in PRUNABLE_COLUMNS:
        column, condition = PRUNABLE_COLUMNS[query]
        assert result.filter(f"({condition}) IS NOT TRUE").isEmpty()
        result = result.drop(column)
    assert_matches_sql(result, SQL_DEFINITIONS[query], data_dir)


def test_intermediate_table_plans_are_captured(spark, written_plans):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert any(operator in written_plans[0] for operator in UNSCALABLE_OPERATORS)


def test_lookup_key_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(trades_sql.EXACT_LOOKUP_KEYS, data_dir).to_pylist()
    estimates = {
        (row.period, row.id_scheme): row
        for row in trades.approx_lookup_keys(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["period"], expected["id_scheme"]]
        assert estimate.lookup_count == expected["lookup_count"]
        assert estimate.distinct_keys == pytest.approx(
            expected["distinct_keys"], rel=0.05, abs=2
        )


def test_delivery_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_sql(events_sql.SORTED_DELIVERY_LAGS, data_dir).to_pylist()
    estimates = {
        (row.broker, row.channel): row
        for row in events.approx_delivery_lag(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        row, lags = estimates[expected["broker"], expected["channel"]], expected["lags"]
        assert (row.delivery_count, row.max_ms) == (len(lags), lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)), len(lags))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]
