"""DuckDB SQL reference queries for ``plans.catalog``."""

from recordflow.plans.common_sql import is_blank, parse_iso_date, strip_whitespace

_IS_NUMERIC = """coalesce(
    field_type IN ('byte', 'short', 'integer', 'long', 'float', 'half_float', 'double', 'scaled_float'), false)"""


def _unnest_json_object(json_expr: str) -> str:
    return f"unnest(map_entries(if(json_type({json_expr}) = 'OBJECT', {json_expr}, '{{}}')::JSON::MAP(TEXT, JSON)))"


def _extract_field_type(definition: str) -> str:
    return f"if(json_type({definition}, '$.type') = 'VARCHAR', json_extract_string({definition}, '$.type'), NULL)"


_CATALOG_CTES = f"""
WITH RECURSIVE readable AS (
    SELECT DISTINCT * FROM index_mappings
    WHERE CASE WHEN json_valid(mapping_json) THEN json_type(mapping_json) = 'OBJECT' END),
definitions AS (
    SELECT index_name, mapping_version, member.key AS path, member.value AS body, 1 AS depth
    FROM (SELECT *, {_unnest_json_object("mapping_json")} AS member FROM readable)
    UNION ALL
    SELECT index_name, mapping_version, path || '.' || member.key, member.value, depth + 1
    FROM (SELECT *, {_unnest_json_object("json_extract(body, '$.properties')")} AS member FROM definitions)),
entries AS (
    FROM (SELECT index_name, mapping_version, path AS field_path, {_extract_field_type("body")} AS field_type, depth,
                 NULL AS parent_path, NULL AS parent_type
          FROM definitions
          UNION ALL
          SELECT index_name, mapping_version, path || '.' || member.key, {_extract_field_type("member.value")}, depth + 1,
                 path, {_extract_field_type("body")}
          FROM (SELECT *, {_unnest_json_object("json_extract(body, '$.fields')")} AS member FROM definitions))
    WHERE field_type IS NOT NULL),
fields AS (
    FROM entries WHERE parent_path IS NOT NULL OR field_type NOT IN ('object', 'nested')
    QUALIFY row_number() OVER (
        PARTITION BY index_name, mapping_version, field_path ORDER BY parent_path IS NULL, field_type, depth) = 1),
highest AS (SELECT index_name, max(mapping_version) AS mapping_version FROM index_mappings GROUP BY ALL)"""

_DECODED_FILTER_CTES = rf"""
typed AS (
    SELECT *, {_IS_NUMERIC} AS is_numeric, coalesce(parent_path, field_path) AS value_path,
           CASE WHEN is_numeric THEN 'number' WHEN field_type = 'date' THEN 'range' ELSE 'terms' END AS kind,
           [{strip_whitespace("p")} FOR p IN string_split(raw_value, ',') IF NOT {is_blank("p")}] AS pieces,
           if(regexp_full_match({strip_whitespace("raw_value")}, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'),
              try_cast({strip_whitespace("raw_value")} AS DOUBLE), NULL) AS number
    FROM asked LEFT JOIN highest USING (index_name) LEFT JOIN fields USING (index_name, mapping_version, field_path)),
judged AS (
    SELECT *, {parse_iso_date("pieces[1]")} AS first_day, {parse_iso_date("pieces[2]")} AS last_day,
           [replace(p, '*', ',') FOR p IN pieces] AS terms,
           CASE WHEN raw_value IS NULL THEN 'Missing value'
                WHEN kind = 'range' THEN if(len(pieces) = 2 AND first_day IS NOT NULL AND last_day IS NOT NULL,
                                            NULL, 'Expected two comma-separated date values')
                WHEN if(kind = 'terms', len(pieces) = 0, {is_blank("raw_value")}) THEN 'Invalid value'
                WHEN kind = 'number' AND isfinite(number) IS NOT TRUE THEN 'Expected a numeric value' END AS problem
    FROM typed)"""

_SAVED_FILTER_CTES = (
    f"{_CATALOG_CTES}, asked AS (FROM search_filters), {_DECODED_FILTER_CTES}"
)

_MATCH_CTES = r"""
leaves AS (
    SELECT record_id, regexp_replace(leaf.fullkey[3:], '\[\d+\]|"', '', 'g') AS value_path, leaf.atom ->> '$' AS found
    FROM customer_records c, json_tree(to_json(c)) leaf WHERE leaf.atom IS NOT NULL),
met AS (
    SELECT DISTINCT search_id, filter_id, record_id
    FROM judged JOIN (SELECT *, try_cast(found AS DOUBLE) AS amount FROM leaves) USING (value_path)
    WHERE index_name = 'customers' AND field_type IS NOT NULL AND CASE kind
        WHEN 'terms' THEN list_contains(terms, found)
        WHEN 'range' THEN try_cast(found AS TIMESTAMP)::DATE BETWEEN first_day AND last_day
        ELSE NOT isnan(amount) AND CASE coalesce(comparison, 'eq')
            WHEN 'eq' THEN amount = number WHEN 'lt' THEN amount < number WHEN 'le' THEN amount <= number
            WHEN 'gt' THEN amount > number WHEN 'ge' THEN amount >= number END END),
hits AS (SELECT search_id, record_id, count(*) AS filters FROM met GROUP BY ALL)"""

BUILD_FIELD_CATALOG = f"{_CATALOG_CTES} SELECT index_name, mapping_version, field_path, field_type FROM fields"

CATALOG_WITH_CONTAINERS = f"""{_CATALOG_CTES}
SELECT index_name, mapping_version, field_path, field_type, depth, field_type IN ('object', 'nested') AS is_container
FROM entries
QUALIFY row_number() OVER (
    PARTITION BY index_name, mapping_version, field_path ORDER BY parent_path IS NULL, field_type, depth) = 1"""

CATALOG_MULTI_FIELDS = f"{_CATALOG_CTES} SELECT DISTINCT * EXCLUDE (depth) FROM entries WHERE parent_path IS NOT NULL"

CATALOG_VERSION_DRIFT = f"""{_CATALOG_CTES},
steps AS (
    SELECT index_name, mapping_version,
           lag(mapping_version) OVER (PARTITION BY index_name ORDER BY mapping_version) AS previous_version
    FROM readable QUALIFY previous_version IS NOT NULL),
earlier AS (
    SELECT s.*, field_path, field_type AS old_type
    FROM steps s JOIN fields f ON f.index_name = s.index_name AND f.mapping_version = s.previous_version),
later AS (SELECT steps.*, field_path, field_type AS new_type FROM steps JOIN fields USING (index_name, mapping_version))
SELECT index_name, mapping_version, field_path, previous_version,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
       old_type, new_type
FROM earlier FULL JOIN later USING (index_name, mapping_version, previous_version, field_path)
WHERE old_type IS DISTINCT FROM new_type"""

CATALOG_TYPE_CONFLICTS = f"""{_CATALOG_CTES}
SELECT field_path, field_type, count(*) AS index_count, min(index_name) AS first_index,
       count(DISTINCT {_IS_NUMERIC}) OVER (PARTITION BY field_path) = 2 AS mixes_numeric
FROM fields JOIN highest USING (index_name, mapping_version)
GROUP BY field_path, field_type QUALIFY count(*) OVER (PARTITION BY field_path) > 1"""

LOOKUP_FIELD_TYPES = f"{_SAVED_FILTER_CTES} SELECT filter_id, mapping_version, field_type, is_numeric FROM typed"

VALIDATE_SEARCH_FILTERS = f"""{_SAVED_FILTER_CTES}
SELECT filter_id, kind, problem,
       if(problem IS NULL AND kind = 'terms', array_to_string(terms, '|'), NULL) AS term_list,
       if(problem IS NULL AND kind = 'number', number, NULL) AS number_value,
       if(problem IS NULL AND kind = 'range', first_day, NULL) AS start_date,
       if(problem IS NULL AND kind = 'range', last_day, NULL) AS end_date
FROM judged"""

RUN_SAVED_SEARCHES = f"""{_SAVED_FILTER_CTES}, {_MATCH_CTES},
searches AS (
    SELECT search_id, count(*) AS filters,
           bool_and(problem IS NULL AND field_type IS NOT NULL
                    AND (kind != 'number' OR coalesce(comparison, 'eq') IN ('eq', 'lt', 'le', 'gt', 'ge'))) AS runnable
    FROM judged WHERE index_name = 'customers' GROUP BY ALL)
SELECT search_id, runnable, if(runnable, count(record_id), NULL) AS match_count
FROM searches LEFT JOIN hits USING (search_id, filters) GROUP BY search_id, runnable"""

SEARCH_BY_CATALOG = f"""{_CATALOG_CTES},
asked AS (
    SELECT 'customers' AS index_name, 1 AS search_id, * FROM (VALUES
        (1, 'segment.keyword', NULL, 'Retail, Pension* Public'),
        (2, 'profile.age', 'ge', ' 30 '),
        (3, 'price', 'gt', '9.5'),
        (4, 'created_at', NULL, '2020-01-01,2024-12-31'),
        (5, 'product_details.open_quantity', 'gt', '20'),
        (6, 'product_details.manufacturer.country', NULL, 'XA,XB,XC')) v(filter_id, field_path, comparison, raw_value)),
{_DECODED_FILTER_CTES}, {_MATCH_CTES}
SELECT record_id, segment, profile.age AS age, price, created_at
FROM customer_records JOIN hits USING (record_id) WHERE filters = 6"""
