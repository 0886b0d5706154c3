import json
import math
import random
from datetime import date, datetime

import pytest

from recordflow.config import ConfigError
from recordflow.functions.index_mappings import extract_mapping_entries
from recordflow.operators import catalog
from recordflow.operators.conditions import COMPARISONS
from recordflow.operators.saved_searches import count_saved_search_matches
from recordflow.operators.search import SearchFilter, search
from tests.helpers import get_physical_plan, collect_sorted_rows, table

SHOP_MAPPING = {
    "title": {"type": "text", "fields": {"exact": {"type": "keyword"}}},
    "stock.count": {"type": "integer"},
    "gone": {"type": "keyword"},
    "items": {
        "type": "nested",
        "properties": {"size": {"type": "double"}, "tags": {"type": "keyword"}},
    },
}


def mappings(spark, *documents):
    json_strings = (
        json.dumps(doc) if isinstance(doc, dict) else doc for doc in documents
    )
    return table(
        spark,
        "index_mappings",
        [("shop", version, text) for version, text in enumerate(json_strings, 1)] * 2,
    )


def field_types_by_path(entries_df):
    return dict(collect_sorted_rows(entries_df, "field_path", "field_type"))


@pytest.fixture
def products(spark):
    schema = "id int, title string, `stock.count` int, items array<struct<size double, tags array<string>>>"
    rows = [
        (
            1,
            "a, b",
            5,
            [{"size": 9.0, "tags": None}, {"size": 1.0, "tags": ["red", None]}],
        ),
        (2, "c", None, [None, {"size": float("nan"), "tags": ["red"]}]),
        (3, None, 7, []),
        (4, "c", 0, None),
    ]
    return table(spark, schema, rows)


def test_container_fields_appear_only_in_field_tree(spark):
    fields = {
        "title": "text",
        "title.exact": "keyword",
        "stock.count": "integer",
        "gone": "keyword",
    }
    fields |= {"items.size": "double", "items.tags": "keyword"}
    assert collect_sorted_rows(
        catalog.field_catalog(mappings(spark, SHOP_MAPPING)), "field_path", "field_type"
    ) == sorted(fields.items())
    assert field_types_by_path(
        catalog.build_field_tree(mappings(spark, SHOP_MAPPING))
    ) == fields | {"items": "nested"}


def test_field_definition_edge_cases(spark):
    document = {
        "type": {"type": "keyword"},
        "properties": {"properties": {"fields": {"type": "long"}}},
        "number": {
            "type": 7,
            "fields": {
                "as": {"type": "object", "fields": {"below": {"type": "ip"}}},
                "no": {},
            },
        },
        "text": '{"type": "keyword"}',
        "list": [{"type": "keyword"}],
        "broken": {"type": "Nested", "properties": [], "fields": None},
        "\ud800": {"type": "🧾"},
    }
    expected = {
        "type": "keyword",
        "properties.fields": "long",
        "number.as": "object",
        "broken": "Nested",
        "?": "🧾",
    }
    assert (
        field_types_by_path(catalog.field_catalog(mappings(spark, document)))
        == expected
    )
    multi_fields_df = catalog.get_multi_fields(mappings(spark, document))
    assert collect_sorted_rows(
        multi_fields_df, "field_path", "parent_path", "parent_type"
    ) == [("number.as", "number", None)]


def test_deduplicates_field_paths(spark):
    document = {
        "a": {
            "fields": {"view": {"type": "z"}},
            "properties": {"b": {"type": "object"}, "c": {"type": "ip"}},
        },
        "a.view": {"type": "a"},
        "a.b": {"type": "text"},
        "a.c": {"type": "ip"},
    }
    assert field_types_by_path(catalog.field_catalog(mappings(spark, document))) == {
        "a.view": "z",
        "a.b": "text",
        "a.c": "ip",
    }
    tree = collect_sorted_rows(
        catalog.build_field_tree(mappings(spark, document)),
        "field_path",
        "field_type",
        "depth",
    )
    assert tree == [("a.b", "object", 2), ("a.c", "ip", 1), ("a.view", "z", 2)]


def test_parser_defers_deduplication_to_spark(spark):
    mappings_df = mappings(
        spark,
        {
            "a": {"type": "object", "properties": {"b": {"type": "long"}}},
            "a.b": {"type": "ip"},
        },
    )
    assert "min_by" in get_physical_plan(catalog.field_catalog(mappings_df))
    entries = mappings_df.select(
        extract_mapping_entries(mappings_df.mapping_json)
    ).first()[0]
    assert sorted(entry[:2] for entry in entries) == [
        ("a", "object"),
        ("a.b", "ip"),
        ("a.b", "long"),
    ]


def test_paths_are_not_deduplicated_across_mappings_with_same_version(spark):
    mappings_df = table(
        spark,
        "index_mappings",
        [
            ("shop", 1, json.dumps({"a": {"type": field_type}}))
            for field_type in ("ip", "long")
        ],
    )
    assert collect_sorted_rows(
        catalog.field_catalog(mappings_df), "field_path", "field_type"
    ) == [("a", "ip"), ("a", "long")]


@pytest.mark.parametrize("levels", [1500, 20_000])
def test_deep_nesting(spark, levels):
    document = (
        '{"a": {"properties": ' * levels
        + r'{"]\"{": {"type": "long", "x": [[], 1]}}'
        + "}}" * levels
    )
    # All documents except the first are intentionally malformed.
    documents = [
        document,
        document[:-1],
        document + "}",
        document.replace("1", "NaN"),
        document.replace("[]", "[}"),
    ]
    assert collect_sorted_rows(
        catalog.build_field_tree(mappings(spark, *documents)), "depth"
    ) == [(levels + 1,)]


def test_malformed_mappings_produce_no_rows(spark):
    # Derive intentionally malformed documents from a valid mapping.
    valid_json = '{"a": {"type": "long"}}'
    malformed_docs = [
        valid_json[:-1],
        valid_json + "}",
        valid_json.replace('"', "'"),
        valid_json[:-1] + ', "b": NaN}',
    ]
    documents = [None, "", "null", f"[{valid_json}]", *malformed_docs]
    assert catalog.field_catalog(mappings(spark, *documents)).collect() == []


def test_schema_drift_skips_malformed_versions(spark, short_stretches):
    versions = [
        {"a": {"type": "long"}},
        "{",
        {"a": {"type": "ip"}, "b": {"type": "ip"}},
        None,
        {},
        {},
    ]
    drift_df = catalog.detect_schema_drift(mappings(spark, *versions))
    assert collect_sorted_rows(
        drift_df, "mapping_version", "previous_version", "field_path", "change_kind"
    ) == [
        (3, 1, "a", "retyped"),
        (3, 1, "b", "added"),
        (5, 3, "a", "removed"),
        (5, 3, "b", "removed"),
    ]


def test_field_types_use_only_latest_mapping_version(spark):
    fields_df = table(
        spark,
        "index_name string, field_path string",
        [("shop", "stock.count"), ("other", "title")],
    )

    def resolve_types(*documents):
        return collect_sorted_rows(
            catalog.with_field_types(fields_df, mappings(spark, *documents)),
            "field_type",
            "is_numeric",
        )

    assert resolve_types("{", SHOP_MAPPING) == [(None, False), ("integer", True)]
    assert resolve_types(SHOP_MAPPING, "{") == [(None, False), (None, False)]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ([], [1, 2, 3, 4]),
        ([("title.exact", "a* b, d")], [1]),
        ([("stock.count", "5", "ge")], [1, 3]),
        ([("items.size", "5", "gt"), ("items.tags", "red")], [1]),
        ([("id", "1")], []),
        ([("gone", "x")], []),
    ],
)
def test_search(spark, products, filters, expected):
    matches_df = search(
        products,
        mappings(spark, SHOP_MAPPING),
        "shop",
        [SearchFilter(*args) for args in filters],
    )
    assert [row[0] for row in collect_sorted_rows(matches_df, "id")] == expected


def test_search_rejects_value_incompatible_with_field_type(spark, products):
    with pytest.raises(ConfigError, match="numeric value for field items.size"):
        search(
            products,
            mappings(spark, SHOP_MAPPING),
            "shop",
            [SearchFilter("items.size", "large")],
        )


def test_invalid_saved_searches_do_not_affect_valid_searches(spark, products):
    filter_rows = [
        (-1, "shop", "title", "nonsense", "c"),
        (2, "shop", "stock.count", None, "7"),
        (3, "shop", "items.tags", None, "red"),
        (3, "shop", "title.exact", None, "c"),
        (4, "shop", "gone", None, "x"),
        (5, "shop", "stock.count", "about", "7"),
        (6, "shop", "title", None, "c"),
        (6, "shop", "title", None, None),
        (7, "shop", "unknown", None, "c"),
        (8, "other", "title", None, "c"),
    ]
    filters_df = table(
        spark,
        "search_filters",
        [(index, *row) for index, row in enumerate(filter_rows)],
    )
    counts = collect_sorted_rows(
        count_saved_search_matches(
            products, filters_df, mappings(spark, SHOP_MAPPING), "shop"
        )
    )
    assert counts == [
        (-1, True, 2),
        (2, True, 1),
        (3, True, 1),
        (4, True, 0),
        *((n, False, None) for n in (5, 6, 7)),
    ]
    assert collect_sorted_rows(
        count_saved_search_matches(
            products, filters_df, mappings(spark, SHOP_MAPPING), "other"
        )
    ) == [(8, False, None)]


def test_many_saved_searches_use_single_scan(spark, written_plans):
    rng = random.Random(5)
    numbers = [-1e300, -3.0, -0.0, 0.5, 1.0, 3.0, 4.0, 1e6]
    dates = [
        date(1, 1, 1),
        date(1969, 12, 31),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(9999, 12, 31),
    ]
    records = [
        (
            rng.sample("abcd", rng.randrange(3)),
            rng.sample([*numbers, math.nan, math.inf], rng.randrange(4)),
            datetime.combine(
                rng.choice(dates), rng.choice([datetime.min, datetime.max]).time()
            ),
        )
        for _ in range(60)
    ]

    def generate_filter_case() -> tuple:
        terms = rng.sample("abcde", 2)
        comparison = rng.choice(list(COMPARISONS))
        number, (start_date, end_date), compare = (
            rng.choice(numbers),
            rng.choices(dates, k=2),
            COMPARISONS[comparison],
        )
        cases = [
            (
                ("tags", None, ",".join(terms)),
                [bool({*terms} & {*record[0]}) for record in records],
            ),
            (
                ("sizes", comparison, str(number)),
                [any(compare(x, number) for x in record[1]) for record in records],
            ),
            (
                ("at", comparison, f"{start_date},{end_date}"),
                [start_date <= record[2].date() <= end_date for record in records],
            ),
        ]
        return rng.choice(cases)

    searches = [
        [generate_filter_case() for _ in range(1 + search_id % 3)]
        for search_id in range(1000)
    ]
    filter_rows = [
        (0, search_id, "shop", *spec)
        for search_id, filters in enumerate(searches)
        for spec, _ in filters
    ]
    mappings_df = mappings(
        spark,
        {
            "tags": {"type": "keyword"},
            "sizes": {"type": "double"},
            "at": {"type": "date"},
        },
    )
    records_df = table(
        spark, "tags array<string>, sizes array<double>, at timestamp_ntz", records
    ).coalesce(3)
    counts_df = count_saved_search_matches(
        records_df, table(spark, "search_filters", filter_rows), mappings_df, "shop"
    )
    assert (
        "".join([*written_plans, get_physical_plan(counts_df)]).count("Coalesce 3") == 1
    )
    expected = [
        sum(map(all, zip(*(match_mask for _, match_mask in filters))))
        for filters in searches
    ]
    assert collect_sorted_rows(counts_df, "search_id", "match_count") == list(
        enumerate(expected)
    )
