import math
from datetime import UTC, date, datetime, timedelta

import pytest

from recordflow.config import ConfigError
from recordflow.operators import conditions
from recordflow.operators.conditions import (
    DateRange,
    Number,
    Terms,
    decode_filter_values,
)
from recordflow.operators.cutoffs import Criteria, RunMode
from recordflow.operators.search import SearchFilter
from recordflow.plans import filters
from recordflow.session import spark_settings
from tests.helpers import get_data_dir, get_physical_plan, collect_sorted_rows, table

RAW_VALUES = [
    *(None, "", " \t", ",", "a", " one , , *two ,one", "\N{NO-BREAK SPACE}"),
    *("42", " -1.5e3 ", "+7", "1.", ".5", "1e999", "NaN"),
    *(
        "٤٢",
        "1_0",
        "1d",
        "2024-01-01",
        " 2024-12-31 ,, 2024-01-01,",
        "2024-01-01,2024-02-30",
        "2024-1-1,2024-01-02",
    ),
    *("0000-01-01,2024-01-01", "20240101,20240102", "2024-01-01,2024-01-02,2024-01-03"),
]


def ids(df):
    return [row[0] for row in collect_sorted_rows(df, "id")]


@pytest.mark.parametrize(
    "data_type", ["bigint", "double", "timestamp_ntz", "timestamp"]
)
def test_cutoff_filters_respect_bounds_and_exclude_null_and_nan(spark, data_type):
    values = [99, 100, 200, 201, math.nan if data_type == "double" else None]
    if data_type.startswith("timestamp"):
        epoch = datetime(1970, 1, 1, tzinfo=UTC if data_type == "timestamp" else None)
        values = [
            epoch + timedelta(seconds=offset)
            for offset in (99.999999, 100, 200, 200.000001)
        ] + [None]
    df = table(spark, f"id int, at {data_type}", list(enumerate(values)))
    assert ids(Criteria("before", "at", (100,))(df)) == [0]
    assert ids(Criteria("between", "at", (100, 200))(df)) == [1, 2]
    assert ids(Criteria("after", "at", (200,))(df)) == [3]


@pytest.mark.parametrize(
    ("config", "message"),
    [
        ({}, "'mode'"),
        ({"mode": "some"}, "run mode"),
        ({"mode": "filtered"}, "'criteria'"),
        (
            {"mode": "unfiltered", "criteria": {"type": "near", "field": "at"}},
            "criteria type",
        ),
        (
            {
                "mode": "filtered",
                "criteria": {"type": "between", "field": "at", "startValue": 1},
            },
            "'endValue'",
        ),
        (
            {
                "mode": "filtered",
                "criteria": {"type": "after", "field": "at", "cutoffValue": "1"},
            },
            "whole number",
        ),
    ],
)
def test_rejects_invalid_run_mode_config(config, message):
    with pytest.raises(ConfigError, match=message):
        RunMode.from_config(config)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (filters.filter_before, "LessThan(traded_at"),
        (filters.filter_after, "GreaterThan(created_at"),
        (filters.filter_between, "LessThanOrEqual(modified_epoch"),
        (filters.filter_term, "EqualTo(desk,Rates, Long)"),
        (filters.filter_terms, "In(desk"),
        (filters.filter_numeric, "GreaterThan(price,250.5)"),
        (filters.filter_date_range, "LessThanOrEqual(created_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, query, pushed):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert (
            pushed
            in get_physical_plan(query(spark, get_data_dir("sf0.001"))).partition(
                "PushedFilters"
            )[2]
        )


def test_parses_typed_filter_values():
    assert Terms.listed("tags", " one , , *two ,") == Terms(("one", ",two"))
    assert Terms.single("name", " fir*st, second ") == Terms(("fir,st, second",))
    assert Number.of("price", " -12.34 ") == Number("eq", -12.34)
    assert DateRange.of("day", " 2024-01-01 , 2024-12-31 ") == DateRange(
        date(2024, 1, 1), date(2024, 12, 31)
    )
    with pytest.raises(ConfigError, match="comparison for field price"):
        Number.of("price", "1", "about")


def test_dataframe_decoding_matches_scalar_parsing(spark):
    cases = [(kind, raw) for kind in ("terms", "number", "range") for raw in RAW_VALUES]
    for row in decode_filter_values(
        table(spark, "kind string, raw_value string", cases)
    ).collect():
        search_filter = SearchFilter("size", row.raw_value)
        if row.problem:
            with pytest.raises(ConfigError, match=f"^{row.problem} for field size$"):
                search_filter.read_as(row.kind)
        else:
            decoded = [
                Terms(tuple(row.terms or ())),
                Number("eq", row.number_value),
                DateRange(row.start_date, row.end_date),
            ]
            assert search_filter.read_as(row.kind) in decoded


def test_numeric_filter_excludes_nan_and_includes_infinity(spark):
    df = table(
        spark, "id int, price double", list(enumerate([1.0, math.nan, math.inf, None]))
    )
    assert ids(conditions.filter_numeric(df, "price", "ge", "1")) == [0, 2]


@pytest.mark.parametrize("data_type", ["string", "timestamp_ntz", "timestamp", "date"])
def test_date_range_includes_full_start_and_end_days(spark, data_type):
    timestamps = [
        "2023-12-31 23:59:59.999999Z",
        "2024-01-01 00:00:00Z",
        "2024-01-02 23:59:59.999999Z",
        "2024-01-03 00:00:00Z",
    ]
    df = table(spark, "id int, at string", list(enumerate(timestamps))).selectExpr(
        "id", f"cast(at AS {data_type}) AS at"
    )
    assert ids(conditions.filter_date_range(df, "at", "2024-01-01,2024-01-02")) == [
        1,
        2,
    ]
    assert ids(conditions.filter_date_range(df, "at", "2024-01-02,2024-01-01")) == []


def test_rejects_unknown_or_incompatible_filter_fields(spark):
    df = table(spark, "name string", [])
    with pytest.raises(ConfigError, match="Unknown field other"):
        conditions.filter_term(df, "other", "a")
    with pytest.raises(ConfigError, match="name is a string"):
        Criteria("before", "name", (1,))(df)
