"""DuckDB SQL equivalents of the queries in ``plans.instruments``."""

from recordflow.plans.common_sql import is_blank, concat_sorted_distinct

_FORWARD_FILL_COLUMNS = "isin cusip sedol alt_b alt_a alt_b_market market market_code market_id line_id currency".split()
_FORWARD_FILL_EXPRS = ", ".join(
    f"last_value(if({is_blank(c)}, NULL, {c}) IGNORE NULLS) OVER above AS {c}"
    for c in _FORWARD_FILL_COLUMNS
)

# CTEs for the forward-filled sheets and the datasets derived from their current lines.
INSTRUMENT_CTES = f"""
blocks AS (
    SELECT *, count(*) FILTER (NOT {is_blank("entity_id")}) OVER (PARTITION BY sheet_id ORDER BY row_no) AS block
    FROM instrument_sheet),
filled AS (
    SELECT sheet_id, row_no, if(block > 0, first_value(entity_id) OVER above, NULL) AS entity_id, {_FORWARD_FILL_EXPRS}
    FROM blocks WINDOW above AS (PARTITION BY sheet_id, block ORDER BY row_no)),
stated AS (FROM filled WHERE entity_id IS NOT NULL AND line_id IS NOT NULL),
current_lines AS (
    FROM stated
    QUALIFY sheet_id = max(sheet_id) OVER (PARTITION BY entity_id)
        AND row_no = max(row_no) OVER (PARTITION BY entity_id, sheet_id, line_id)),
records AS (
    SELECT entity_id, arg_min(isin, row_no) AS isin, arg_min(cusip, row_no) AS cusip, {concat_sorted_distinct("sedol")} AS sedols,
           {concat_sorted_distinct("alt_a")} AS alt_a_ids, {concat_sorted_distinct("alt_b")} AS alt_b_ids, count(*) AS line_count
    FROM current_lines GROUP BY ALL),
listings AS (
    SELECT entity_id, scheme, alt_id, first(other_id ORDER BY row_no) AS other_id,
           first(market ORDER BY row_no) AS market, first(market_code ORDER BY row_no) AS market_code,
           first(market_id ORDER BY row_no) AS market_id, first(currency ORDER BY row_no) AS currency,
           {concat_sorted_distinct("line_id")} AS line_ids, list(line_id ORDER BY line_id) AS line_list
    FROM (SELECT 'alt_a' AS scheme, alt_a AS alt_id, alt_b AS other_id, * FROM current_lines
          UNION ALL SELECT 'alt_b', alt_b, alt_a, * FROM current_lines)
    WHERE alt_id IS NOT NULL GROUP BY ALL),
pointers AS (
    SELECT scheme, alt_id, if(count(*) = 1, min(entity_id), NULL) AS entity_id, count(*) AS entity_count
    FROM listings GROUP BY scheme, alt_id),
all_pointers AS (FROM pointers UNION ALL SELECT 'entity', entity_id, entity_id, 1 FROM records)"""

CACHED_LINES = """
SELECT cache_key, hash['entity_id'] AS entity_id, hash['alt_a'] AS alt_a, hash['alt_b'] AS alt_b,
       hash['market'] AS market, hash['line_id'] AS line_id, hash['currency'] AS currency
FROM (SELECT cache_key, map_from_entries(list((field_name, field_value))) AS hash
      FROM cache_hashes WHERE starts_with(cache_key, 'entity:') AND contains(cache_key, ':tl:') GROUP BY ALL)"""


def _json_object(members: dict[str, str]) -> str:
    """Build a SQL expression for a JSON object from already serialised members, omitting nulls."""
    member_exprs = ", ".join(
        f"""'"{name}":' || {value}""" for name, value in members.items()
    )
    return f"'{{' || concat_ws(',', {member_exprs}) || '}}'"


def _listing_map(scheme: str, other_scheme: str) -> str:
    columns = {
        other_scheme: "other_id",
        "market": "market",
        "code": "market_code",
        "id": "market_id",
        "currency": "currency",
    }
    members = columns | {"trading_line_ids": "line_list"}
    entry = _json_object(
        {name: f"to_json({column})" for name, column in members.items()}
    )
    entries = f"string_agg(to_json(alt_id) || ':' || {entry}, ',' ORDER BY alt_id) FILTER (scheme = '{scheme}')"
    return f"'{{' || coalesce({entries}, '') || '}}' AS {scheme}_market_map"


def _json_list(column: str) -> str:
    return f"to_json(list_sort(list_distinct(list({column}))))"


_LISTING_MAPS_CTE = f"""maps AS (
    SELECT entity_id, {_listing_map("alt_a", "alt_b")}, {_listing_map("alt_b", "alt_a")}
    FROM records LEFT JOIN listings USING (entity_id) GROUP BY entity_id)"""

_DOCUMENT_FIELDS = (
    "isin",
    "cusip",
    "sedol",
    "alt_a_ids",
    "alt_b_ids",
    "alt_a_market_map",
    "alt_b_market_map",
)

SHEET_FILL_DOWN = f"WITH {INSTRUMENT_CTES} FROM filled"

UPSERT_TRADING_LINES = f"""WITH {INSTRUMENT_CTES}
SELECT entity_id, line_id, sheet_id, row_no, isin, cusip, sedol, alt_a, alt_b, market, market_code, market_id, currency
FROM current_lines"""

BUILD_REFERENCE_STORE = f"""WITH {INSTRUMENT_CTES}
SELECT *, (SELECT count(*) FROM pointers WHERE pointers.entity_id = records.entity_id) AS pointer_count FROM records"""

LISTING_MAPS = f"WITH {INSTRUMENT_CTES} SELECT * EXCLUDE (line_list) FROM listings"

REVERSE_POINTERS = f"""WITH {INSTRUMENT_CTES}
SELECT scheme, alt_id, scheme || ':' || alt_id AS pointer_key, entity_id, entity_count, entity_count > 1 AS ambiguous
FROM pointers"""

EXPORT_ENTITY_HASHES = f"""WITH {INSTRUMENT_CTES}, {_LISTING_MAPS_CTE},
hashes AS (
    SELECT 'entity:' || entity_id AS cache_key, isin, cusip, sedols AS sedol, alt_a_ids, alt_b_ids, alt_a_market_map,
           alt_b_market_map
    FROM records JOIN maps USING (entity_id))
FROM hashes UNPIVOT (field_value FOR field_name IN ({", ".join(_DOCUMENT_FIELDS)}))"""

EXPORT_CANONICAL_JSON = f"""WITH {INSTRUMENT_CTES}, {_LISTING_MAPS_CTE},
members AS (
    SELECT entity_id, to_json(arg_min(isin, row_no)) AS isin, to_json(arg_min(cusip, row_no)) AS cusip,
           {_json_list("sedol")} AS sedol, {_json_list("alt_a")} AS alt_a_ids, {_json_list("alt_b")} AS alt_b_ids
    FROM current_lines GROUP BY entity_id)
SELECT entity_id, {_json_object({name: name for name in _DOCUMENT_FIELDS})} AS document
FROM members JOIN maps USING (entity_id)"""

EXPORT_LINE_HASHES = f"""WITH {INSTRUMENT_CTES}
SELECT cache_key, field_name, field_value
FROM (SELECT 'entity:' || entity_id || ':tl:' || line_id AS cache_key, * FROM current_lines)
UNPIVOT (field_value FOR field_name IN (entity_id, alt_a, alt_b, market, line_id, currency))"""

FETCH_LINE_HASHES = f"""WITH {INSTRUMENT_CTES}
FROM ({CACHED_LINES}) WHERE cache_key IN (SELECT 'entity:' || entity_id || ':tl:' || line_id FROM current_lines)"""

SYNC_LINE_CACHE = f"""
SELECT cache_key, field_name,
       CASE WHEN cached.field_value IS NULL THEN 'insert' WHEN wanted.field_value IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       cached.field_value AS old_value, wanted.field_value AS new_value
FROM (FROM cache_hashes
      WHERE starts_with(cache_key, 'entity:') AND contains(cache_key, ':tl:')
        AND field_name IN ('entity_id', 'alt_a', 'alt_b', 'market', 'line_id', 'currency')) cached
FULL JOIN ({EXPORT_LINE_HASHES}) wanted USING (cache_key, field_name)
WHERE old_value IS DISTINCT FROM new_value"""

MAINTAIN_LINE_INDEX = f"""WITH {INSTRUMENT_CTES}
SELECT alt_a, cache_key, CASE WHEN line_id IS NULL THEN 'removed' WHEN was THEN 'kept' ELSE 'added' END AS status,
       entity_id, line_id, currency
FROM (SELECT alt_a, cache_key, true AS was FROM ({CACHED_LINES}) WHERE alt_a IS NOT NULL)
FULL JOIN (SELECT 'entity:' || entity_id || ':tl:' || line_id AS cache_key, *
           FROM current_lines WHERE alt_a IS NOT NULL) USING (alt_a, cache_key)"""

CONSOLIDATE_IDENTIFIERS = f"""WITH RECURSIVE {INSTRUMENT_CTES},
held AS (
    SELECT DISTINCT entity_id, kind, id FROM current_lines UNPIVOT (id FOR kind IN (isin, cusip, sedol, alt_a, alt_b))),
links AS (SELECT DISTINCT a.entity_id AS one, b.entity_id AS other FROM held a JOIN held b USING (kind, id)),
reach AS (
    SELECT entity_id, entity_id AS reached FROM records
    UNION SELECT entity_id, other FROM reach JOIN links ON one = reached)
SELECT entity_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(old.{c} IS DISTINCT FROM new.{c}, '{c}', NULL)" for c in _FORWARD_FILL_COLUMNS
)

TRADING_LINE_HISTORY = f"""WITH {INSTRUMENT_CTES},
versions AS (FROM stated QUALIFY row_no = max(row_no) OVER (PARTITION BY entity_id, sheet_id, line_id)),
steps AS (
    SELECT *, lag(sheet_id) OVER (PARTITION BY entity_id ORDER BY sheet_id) AS previous_sheet_id
    FROM (SELECT DISTINCT entity_id, sheet_id FROM versions) QUALIFY previous_sheet_id IS NOT NULL),
compared AS (
    SELECT entity_id, line_id, s.sheet_id, previous_sheet_id,
           first(v) FILTER (v.sheet_id = previous_sheet_id) AS old, first(v) FILTER (v.sheet_id = s.sheet_id) AS new
    FROM steps s JOIN versions v USING (entity_id) WHERE v.sheet_id IN (s.sheet_id, previous_sheet_id) GROUP BY ALL)
SELECT entity_id, line_id, sheet_id, previous_sheet_id,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       if(change_kind = 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
FROM compared WHERE changed_columns IS DISTINCT FROM ''"""
