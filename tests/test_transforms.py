import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from recordflow.config import ConfigError
from recordflow.functions.transforms import Transform
from recordflow.operators.mapping import apply_mappings
from tests.helpers import table

# This local time falls in a daylight saving gap, so it doesn't exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 5)


def transform_value(spark, data_type, value, transform, **options):
    df = table(
        spark, f"value {data_type}, other string, absent string", [(value, "b", None)]
    )
    return (
        apply_mappings(
            df, [{"from": "value", "transform": transform, "to": ["out"], **options}]
        )
        .first()
        .out
    )


@pytest.mark.parametrize(
    ("data_type", "value", "transform", "expected"),
    [
        ("string", "ÄB", "LOWERCASE", "äb"),
        ("string", "straße", "toUpperCase:ignored", "STRASSE"),
        ("string", "\t\v a b\N{NO-BREAK SPACE}\r\n", "trim", "a b\N{NO-BREAK SPACE}"),
        (
            "string",
            " 1\f2\N{NO-BREAK SPACE}3\v",
            "removeSpaces",
            "12\N{NO-BREAK SPACE}3",
        ),
        ("string", "a", "concat:value:absent:other: ", "a b"),
        ("string", "a", "concat:value:other:", "ab"),
        ("string", None, "concat:value:absent:-", ""),
        ("string", "🧾ledger", "substring:0:3", "🧾le"),
        ("string", "🧾ledger", "substring:2:3", "led"),
        ("string", "a-b-c", "replace:-:", "abc"),
        ("string", "a12b3", "replace:[0-9]+:#", "a#b#"),
        ("double", 50.0, "multiply:1.5", 75.0),
        ("int", 5, "divide:2", 2.5),
        ("string", "2.5", "add:10", 12.5),
        ("string", "n/a", "subtract:5", None),
        ("double", 1.005, "round:2", 1.01),
        ("double", -0.125, "round:2", -0.13),
        ("double", -math.inf, "round:2", -math.inf),
        ("int", -7, "abs", 7),
        ("int", -(2**31), "abs", None),
        (
            "timestamp_ntz",
            datetime(2025, 1, 2, 3, 4, 5, 999_999),
            "dateFormat:HH:mm:ss",
            "03:04:05",
        ),
        (
            "timestamp_ntz",
            DST_GAP_TIMESTAMP,
            "dateFormat:EEEE dd-MMM HH:mm",
            "Sunday 10-Mar 02:30",
        ),
        ("date", date(1931, 7, 4), "dateFormat:MMMM dd, yyyy", "July 04, 1931"),
        ("string", "2025-01-02", "dateFormat:dd/MM/yyyy", "02/01/2025"),
        ("string", "2024-02-29", "toDate", date(2024, 2, 29)),
        ("string", "02/30/2024", "toDate:MM/dd/yyyy", None),
        ("string", "2/3/2024", "toDate:MM/dd/yyyy", None),
        ("string", "02/03/+02024", "toDate:MM/dd/yyyy", None),
        ("string", "02/03/2024\n", "toDate:MM/dd/yyyy", None),
        ("string", "٠٢/03/2024", "toDate:MM/dd/yyyy", None),
        ("string", "2024-03-10 02:30:05", "toTimestamp", DST_GAP_TIMESTAMP),
        ("string", "2024-03-10 24:00:00", "toTimestamp", None),
        ("string", "2024-03-10 23:59:60", "toTimestamp", None),
        ("string", "", "whenNull:N/A", ""),
        ("string", None, "whenNull:at 12:00", "at 12:00"),
        ("string", None, "coalesce:absent:other:none", "b"),
        ("int", None, "coalesce:0", 0),
        ("decimal(5,2)", None, "whenNull:1.5", Decimal("1.50")),
        ("date", None, "whenNull:2025-01-02", date(2025, 1, 2)),
        ("timestamp_ntz", None, "whenNull:2024-03-10 02:30:05", DST_GAP_TIMESTAMP),
    ],
)
def test_transform(spark, data_type, value, transform, expected):
    result = transform_value(spark, data_type, value, transform)
    assert (result, type(result)) == (expected, type(expected))


def test_explicit_args_can_contain_colons(spark):
    assert (
        transform_value(spark, "string", "12:30", "replace", args=[":", "h"]) == "12h30"
    )


@pytest.mark.parametrize(
    "text",
    [
        "reverse",
        "multiply",
        "multiply:a",
        "add:1:2",
        "add:nan",
        "divide:0",
        "round:1.5",
        "substring:1",
        "concat: ",
    ],
)
def test_rejects_invalid_transforms(text):
    with pytest.raises(ConfigError, match=text.partition(":")[0]):
        Transform.of(text)


@pytest.mark.parametrize(
    "text",
    [
        "replace:(:x",
        "replace:a:$",
        "replace:(a):$2",
        "dateFormat:YYYY-MM-dd",
        "toDate:E",
    ],
)
def test_rejects_invalid_patterns_before_reading_rows(spark, text):
    with pytest.raises(ConfigError, match="pattern"):
        apply_mappings(
            table(spark, "value string", []),
            [{"from": "value", "transform": text, "to": ["out"]}],
        )


@pytest.mark.parametrize(
    ("data_type", "default"),
    [
        ("int", "N/A"),
        ("tinyint", "128"),
        ("decimal(5,2)", "1.234"),
        ("decimal(5,2)", "1000"),
        ("date", "soon"),
    ],
)
def test_rejects_default_incompatible_with_column_type(spark, data_type, default):
    with pytest.raises(ConfigError, match="doesn't fit"):
        transform_value(spark, data_type, None, f"whenNull:{default}")
