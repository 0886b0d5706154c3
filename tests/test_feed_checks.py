"""Test file-level and row-level feed validation. The files are synthetic, and most are intentionally malformed."""

import csv
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions.numbers import (
    parse_exact_bigint,
    parse_exact_decimal,
    is_out_of_range,
)
from recordflow.functions.text import WHITESPACE, csv_line, is_blank
from recordflow.operators import framing
from recordflow.operators.row_checks import check_rows
from recordflow.sources.feeds import ColumnRule, FeedSource, sources_from_table
from tests.helpers import get_physical_plan, collect_sorted_rows, table

SOURCE = FeedSource("cash", (".txt",), "H+", "*T", "|", ("id", "name"))
HEADER, NAMES = "H+ 2024366", "id|name"
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def make_inbox_lines(spark, *files):
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]
    return table(spark, "inbox_lines", rows[::-1])


def listing(spark, file_names):
    rows = [
        (index, "cash", name, datetime(2025, 1, 1))
        for index, name in enumerate(file_names)
    ]
    return table(spark, "inbox_files", rows)


def get_error_codes(spark, source, lines):
    lines_df = table(spark, "row_no bigint, line_text string", list(enumerate(lines)))
    validation_df = check_rows(
        lines_df.selectExpr("1 AS file_id", "'cash' AS source_name", "*"), [source]
    )
    results = collect_sorted_rows(
        validation_df, "row_no", "col_index", "code", "message"
    )
    assert all(bool(message) == bool(code) for _, _, code, message in results)
    return [(lines[row_no], col_index, code) for row_no, col_index, code, _ in results]


def test_queues_only_files_with_exact_extension_match(spark):
    files_df = listing(spark, ["b.txt", "_a.txt", "a.TXT", "a.txt.tmp", "Z z.txt"])
    queue = collect_sorted_rows(
        framing.with_queue_position(files_df, [SOURCE]), "queue_position", "file_name"
    )
    assert queue == [(1, "Z z.txt"), (2, "_a.txt"), (3, "b.txt")]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    lines_df = make_inbox_lines(
        spark,
        ["a", "b"],
        ["b", "a"],
        ["a", "b"],
        ["a", "b", ""],
        ["a", "b"],
        ["a", "b"],
        [],
        [],
    )
    files_df = listing(
        spark,
        [*(f"{index}.txt" for index in range(5)), "ignored.dat", "6.txt", "7.txt"],
    )
    assert collect_sorted_rows(
        framing.find_duplicate_files(files_df, lines_df, [SOURCE]),
        "file_id",
        "original_file_id",
    ) == [(2, 0), (4, 0)]


def test_line_roles_depend_only_on_position(spark, short_stretches):
    lines_df = make_inbox_lines(
        spark,
        ["", HEADER, " \t", NAMES, "*T 1", "", "", "", "1|a", "2|b", ""],
        ["one", "two"],
    )
    assert collect_sorted_rows(
        framing.line_roles(lines_df), "file_id", "line_no", "line_role", "row_no"
    ) == [
        (0, 2, "header", None),
        (0, 4, "columns", None),
        (0, 5, "data", 1),
        (0, 9, "data", 2),
        (0, 10, "trailer", None),
        (1, 1, "header", None),
        (1, 2, "columns", None),
    ]


def test_file_validation_reports_all_rejection_reasons(spark):
    cases = [
        (["", HEADER, NAMES, "1|a", "", "*T 9", "*T " + "0" * 30 + "2", " "], ""),
        ([HEADER, NAMES, "*T 0"], ""),
        (["H+ 2025366", NAMES, "*T 0"], "BAD_HEADER"),
        (["H+ 2025000", NAMES, "*T 0"], "BAD_HEADER"),
        (["HH 2025001", NAMES, "*T 0"], "BAD_HEADER"),
        ([HEADER + " ", NAMES, "*T 0"], "BAD_HEADER"),
        ([HEADER, "id|Name", "*T 1"], "BAD_COLUMNS,COUNT_MISMATCH"),
        ([HEADER, NAMES, "*T ٠"], "BAD_TRAILER"),
        ([HEADER, NAMES, "*T 0\N{LINE SEPARATOR}"], "BAD_TRAILER"),
        ([HEADER, NAMES, f"*T {2**64}"], "COUNT_MISMATCH"),
        ([HEADER, NAMES], "BAD_TRAILER"),
        ([HEADER, "*T 0"], "BAD_COLUMNS"),
        ([HEADER], "BAD_COLUMNS,BAD_TRAILER"),
        ([" "], "BAD_HEADER,BAD_COLUMNS,BAD_TRAILER"),
        ([], "BAD_HEADER,BAD_COLUMNS,BAD_TRAILER"),
    ]
    files_df = listing(spark, [f"{index}.txt" for index in range(len(cases))])
    validation_df = framing.validate_files(
        files_df, make_inbox_lines(spark, *(lines for lines, _ in cases)), [SOURCE]
    )
    assert collect_sorted_rows(validation_df, "file_id", "reasons") == [
        (index, reasons) for index, (_, reasons) in enumerate(cases)
    ]
    assert collect_sorted_rows(
        validation_df.filter("file_id = 0"), "business_date", "data_rows"
    ) == [(date(2024, 12, 31), 2)]
    assert "row_number(), 2, Partial" in get_physical_plan(validation_df)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            ColumnRule(1, required=True, max_length=1),
            {" \t": "REQUIRED", "🧾": None, "\xa0": None, "ab": "LENGTH"},
        ),
        (
            ColumnRule(1, cell_type="integer", max_value=5),
            {" ": None, "+1": "TYPE", "1 ": "TYPE", "9" * 400: "RANGE"},
        ),
        (
            ColumnRule(1, cell_type="decimal", min_value=0),
            {"-0.0": None, "1.": "TYPE", "1e3": "TYPE", "-0.1": "RANGE"},
        ),
        (
            ColumnRule(1, cell_type="date"),
            {"2024-02-29": None, "2025-02-29": "TYPE", "2025-2-1": "TYPE"},
        ),
        (
            ColumnRule(1, cell_pattern="a|b'\\$", allowed=("a",)),
            {"a": None, "ab": "PATTERN", "b'$": "ALLOWED"},
        ),
        (ColumnRule(1, allowed=()), {"": None, "a": "ALLOWED"}),
        (ColumnRule(1, max_value=1), {"text": None, "2": "RANGE"}),
    ],
)
def test_reports_first_error_code_per_cell(spark, rule, expected):
    results = get_error_codes(
        spark,
        replace(SOURCE, expected_columns=("id",), column_rules=(rule,)),
        list(expected),
    )
    assert {cell: code for cell, _, code in results} == expected


def test_column_count_mismatch_suppresses_other_errors(spark):
    source = replace(
        SOURCE,
        column_delimiter=".*",
        column_rules=(ColumnRule(1, True), ColumnRule(2, True)),
    )
    assert get_error_codes(spark, source, [".*", "a.*b.*", "a.*b"]) == [
        (".*", 1, "REQUIRED"),
        (".*", 2, "REQUIRED"),
        ("a.*b.*", 0, "COLUMN_COUNT"),
        ("a.*b", None, None),
    ]


def test_range_checks_support_arbitrary_precision(spark):
    epsilon_digits = "0" * 60 + "1"
    nines = "9" * 60
    magnitudes = [
        "0",
        "0.0",
        f"0.{epsilon_digits}",
        "0.1",
        f"0.1{epsilon_digits}",
        f"0.0{nines}",
        "7",
        "0365",
        f"365.{epsilon_digits}",
        f"364.{nines}",
    ]
    texts = [
        sign + magnitude
        for magnitude in [*magnitudes, "1" + "0" * 22, "1" + "0" * 21 + "1", "9" * 400]
        for sign in ("", "-")
    ]
    bounds = [
        sign * magnitude
        for magnitude in (0.0, 0.1, 365.0, 1e22, float("inf"))
        for sign in (1, -1)
    ]
    predicates = [
        is_out_of_range(F.col("text"), *limits)
        for bound in bounds
        for limits in ((bound, None), (None, bound))
    ]
    for text, *actual in collect_sorted_rows(
        table(spark, "text string", [(text,) for text in texts]), "text", *predicates
    ):
        value = Decimal(text)
        exact_bounds = (Decimal(str(bound)) for bound in bounds)
        assert actual == [
            out_of_range
            for bound in exact_bounds
            for out_of_range in (value < bound, value > bound)
        ]


def test_exact_numeric_parsing_never_rounds(spark):
    df = table(
        spark,
        "text string",
        [("031.57000000",), ("31.570001",), ("7.00",), ("9" * 50,)],
    )
    assert collect_sorted_rows(
        df,
        "text",
        parse_exact_decimal(F.col("text"), 12, 4),
        parse_exact_bigint(F.col("text")),
    ) == [
        ("031.57000000", Decimal("31.57"), None),
        ("31.570001", None, None),
        ("7.00", 7, 7),
        ("9" * 50, None, None),
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=4), min_size=2, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_lines_round_trip(spark, rows):
    cells_df = table(spark, "cells array<string>", [(cells,) for cells in rows])
    csv_df = cells_df.select("cells", csv_line(F.col("cells")))
    assert all(next(csv.reader([line])) == cells for cells, line in csv_df.collect())


@few_examples
@given(
    st.lists(
        st.text(WHITESPACE + "\x00!'\\u%_🧾", max_size=5), min_size=20, max_size=40
    )
)
def test_only_ascii_whitespace_is_blank(spark, texts):
    df = table(
        spark, "text string", [(text,) for text in [*texts, None, "\N{NO-BREAK SPACE}"]]
    )
    for text, blank in collect_sorted_rows(df, "text", is_blank(F.col("text"))):
        assert blank == (not (text or "").strip(WHITESPACE))


def test_config_values_are_treated_as_literals(spark):
    allowed = ("${spark.app.name}", "\\u0041", "it's", "100%s")
    source = replace(
        SOURCE,
        expected_columns=("a\tb",),
        column_rules=(ColumnRule(1, allowed=allowed),),
    )
    assert [code for _, _, code in get_error_codes(spark, source, [*allowed, "A"])] == [
        None
    ] * len(allowed) + ["ALLOWED"]


def test_source_without_rules_validates_only_column_count(spark):
    assert get_error_codes(spark, SOURCE, ["|", "a"]) == [
        ("|", None, None),
        ("a", 0, "COLUMN_COUNT"),
    ]


def test_numbered_and_unnumbered_data_lines_match(spark, short_stretches):
    valid_lines = [
        "",
        HEADER,
        "",
        NAMES,
        "*T 1",
        "",
        "",
        "",
        "1|a",
        "1|a",
        " ",
        "*T 3",
        "",
    ]
    lines_df = make_inbox_lines(spark, valid_lines, ["rejected"] * 5)
    validation_df = framing.validate_files(
        listing(spark, ["a.txt", "b.txt"]), lines_df, [SOURCE]
    )
    assert collect_sorted_rows(
        framing.data_rows(validation_df, lines_df), "row_no", "line_text"
    ) == [(1, "*T 1"), (2, "1|a"), (3, "1|a")]
    assert collect_sorted_rows(
        framing.get_data_lines(validation_df, lines_df), "line_no"
    ) == [(5,), (9,), (10,)]


@pytest.mark.parametrize(
    "rule", [{"col_index": 1, "requierd": True}, {"col_index": 1, "cell_type": "money"}]
)
def test_rejects_rule_with_unknown_key_or_type(rule):
    with pytest.raises(ConfigError, match="Unknown"):
        ColumnRule.from_config(rule)


def test_applies_per_source_rules_across_many_sources(spark, monkeypatch):
    monkeypatch.setattr("recordflow.operators.row_checks.LAYOUTS_PER_PASS", 2)
    source_configs = [
        (
            f"s{key}",
            [".txt"],
            "H",
            "T",
            "|",
            ["id"],
            [{"col_index": 1, "max_length": key % 5}],
        )
        for key in range(1001)
    ]
    lines_df = spark.range(1001).selectExpr(
        "id", "concat('s', id) AS source_name", "'abc' AS line_text"
    )
    validation_df = check_rows(
        lines_df, sources_from_table(table(spark, "feed_sources", source_configs))
    )
    assert collect_sorted_rows(validation_df, "id", "valid") == [
        (key, key % 5 >= 3) for key in range(1001)
    ]
