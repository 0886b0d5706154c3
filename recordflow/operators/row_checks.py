"""Validate the data rows of feed files against each source's column rules, without shuffling the rows."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions.columns import (
    any_of,
    first_match,
    without_whole_stage_codegen,
)
from recordflow.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_out_of_range,
)
from recordflow.functions.text import csv_line, is_blank, matches, split_literal
from recordflow.functions.times import parse_iso_date
from recordflow.sources.feeds import ColumnRule, FeedSource

# Rules are compiled into the query plan, so limit the number of row schemas per pass to keep the plan small.
LAYOUTS_PER_PASS = 64

_NUMBER_PATTERNS = {"integer": INTEGER_PATTERN, "decimal": DECIMAL_PATTERN}


class _RowSchema(NamedTuple):
    """A source's expected row format. Sources with the same schema share validation expressions."""

    delimiter: str
    names: tuple[str, ...]
    rules: tuple[ColumnRule, ...]


class _CellCheck(NamedTuple):
    """A cell check: its error ``code``, failure condition (``fails``) and message text after "must" (``demand``)."""

    code: str
    fails: Column
    demand: str


def check_rows(df: DataFrame, sources: Sequence[FeedSource]) -> DataFrame:
    """Split each row's ``line_text`` into ``cells`` and validate them in the same pass.

    A ``valid`` row is returned once, with its ``csv_line``. An invalid row is returned once per error, with a 0-based
    ``error_no`` and the error's ``col_index``, ``code`` and ``message``.

    Rows are split at every delimiter, with no quote handling or trimming. A row with invalid UTF-8 reports only
    ENCODING, and one with the wrong number of cells only COLUMN_COUNT, both for column 0. Otherwise each cell reports
    its first failed check, in the order REQUIRED, TYPE, PATTERN, RANGE, ALLOWED, LENGTH. Blank optional cells pass.
    """
    if not sources:
        raise ConfigError("At least one source must be configured")
    sources_by_schema = defaultdict(list)
    for source in sources:
        sources_by_schema[
            _RowSchema(
                source.column_delimiter, source.expected_columns, source.column_rules
            )
        ].append(source.source_name)
    return reduce(
        DataFrame.union,
        (
            _validate_rows_by_schema(df, dict(batch))
            for batch in batched(sources_by_schema.items(), LAYOUTS_PER_PASS)
        ),
    )


def _validate_rows_by_schema(
    df: DataFrame, sources_by_schema: Mapping[_RowSchema, list[str]]
) -> DataFrame:
    predicates = {
        schema: F.col("source_name").isin(names)
        for schema, names in sources_by_schema.items()
    }
    line = F.col("line_text")
    is_valid = F.isnull("error")
    error_parts = F.split("error", "\t")
    output_exprs = {
        "valid": is_valid,
        "csv_line": F.when(is_valid, csv_line(F.col("cells"))),
        "col_index": error_parts[0].cast("int"),
        "code": error_parts[1],
        "message": error_parts[2],
    }
    cells = first_match(
        (predicate, split_literal(line, schema.delimiter))
        for schema, predicate in predicates.items()
    )
    encoding_case = ~F.is_valid_utf8(line), F.lit(
        [_encode_error(0, "ENCODING", "The row must be valid UTF-8")]
    )
    errors = first_match(
        [
            encoding_case,
            *(
                (predicate, _build_cell_errors(schema.names, schema.rules))
                for schema, predicate in predicates.items()
            ),
        ]
    )
    return (
        df.filter(any_of(predicates.values()))
        .withColumn("cells", cells)
        .withColumn("errors", without_whole_stage_codegen(errors))
        .select(
            "*",
            F.posexplode_outer(F.array_compact("errors")).alias("error_no", "error"),
        )
        .withColumns(output_exprs)
        .drop("errors", "error")
    )


def select_valid_cells(
    validated_df: DataFrame, source: FeedSource, *keep_cols: str
) -> DataFrame:
    """Return one source's valid rows, with a string column for each of its expected columns."""
    cells = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(source.expected_columns)
    )
    valid_df = validated_df.filter(
        F.col("valid") & (F.col("source_name") == source.source_name)
    )
    return valid_df.select("file_id", "row_no", *keep_cols, *cells)


def summarize_feed_quality(
    file_results_df: DataFrame, validated_df: DataFrame
) -> DataFrame:
    """Count rejected files, failed uploads and invalid rows per source and arrival date."""
    errors_df = validated_df.filter("NOT valid")
    error_counts_df = errors_df.groupBy("file_id").agg(
        F.count_if(F.col("error_no") == 0).alias("invalid_rows"),
        F.count("*").alias("error_count"),
    )
    files_df = file_results_df.join(error_counts_df, "file_id", "left").fillna(
        0, ["invalid_rows", "error_count"]
    )
    is_accepted = F.col("accepted")
    report_df = files_df.groupBy(
        "source_name", F.to_date("arrived_at").alias("arrival_date")
    ).agg(
        F.count("*").alias("file_count"),
        F.count_if(~is_accepted).alias("rejected_files"),
        F.count_if(is_accepted & F.col("store_down")).alias("failed_uploads"),
        F.sum(F.when(is_accepted, F.col("data_rows")).otherwise(0)).alias("data_rows"),
        F.sum("invalid_rows").alias("invalid_rows"),
        F.sum("error_count").alias("error_count"),
    )
    return report_df.withColumn(
        "invalid_share", F.try_divide("invalid_rows", "data_rows")
    )


@lru_cache(1024)
def _build_cell_errors(
    col_names: tuple[str, ...], rules: tuple[ColumnRule, ...]
) -> Column:
    """Build an array with an error or null for each cell that has a rule.

    The expression is cached because it is large and every batch needs it.
    """
    cells = F.col("cells")
    column_count = len(col_names)
    rules_by_index = {rule.col_index: rule for rule in rules}
    cell_errors = (
        _first_cell_error(cells[index - 1], name, rules_by_index[index])
        for index, name in enumerate(col_names, 1)
        if index in rules_by_index
    )
    column_count_error = F.lit(
        [_encode_error(0, "COLUMN_COUNT", f"The row must have {column_count} cells")]
    )
    return F.when(F.size(cells) == column_count, F.array(*cell_errors)).otherwise(
        column_count_error
    )


def _encode_error(col_index: int, code: str, message: str) -> str:
    """Encode an error as a tab-separated string, collapsing its message to a single line."""
    return f"{col_index}\t{code}\t{' '.join(message.split())}"


def _first_cell_error(cell: Column, col_name: str, rule: ColumnRule) -> Column:
    """Return a cell's first validation error, or null if it is valid."""
    required_error = (
        _encode_error(rule.col_index, "REQUIRED", f"{col_name} must not be blank")
        if rule.required
        else None
    )
    error_cases = (
        (
            check.fails,
            _encode_error(
                rule.col_index, check.code, f"{col_name} must {check.demand}"
            ),
        )
        for check in _build_cell_checks(cell, rule)
    )
    return first_match([(is_blank(cell), required_error), *error_cases])


def _build_cell_checks(cell: Column, rule: ColumnRule) -> Iterator[_CellCheck]:
    """Yield a rule's checks for a non-blank cell, in evaluation order."""
    if rule.cell_type == "date":
        yield _CellCheck(
            "TYPE", parse_iso_date(cell).isNull(), "be a real date written YYYY-MM-DD"
        )
    if rule.cell_type in _NUMBER_PATTERNS:
        yield _CellCheck(
            "TYPE",
            ~matches(cell, _NUMBER_PATTERNS[rule.cell_type]),
            f"be of type {rule.cell_type}",
        )
    if rule.cell_pattern is not None:
        yield _CellCheck(
            "PATTERN", ~matches(cell, rule.cell_pattern), f"match {rule.cell_pattern}"
        )
    if rule.min_value is not None or rule.max_value is not None:
        yield _build_range_check(cell, rule)
    if rule.allowed is not None:
        yield _CellCheck(
            "ALLOWED",
            ~cell.isin(list(rule.allowed)),
            f"be one of {', '.join(rule.allowed)}",
        )
    if rule.max_length is not None:
        yield _CellCheck(
            "LENGTH",
            F.length(cell) > rule.max_length,
            f"have at most {rule.max_length} characters",
        )


def _build_range_check(cell: Column, rule: ColumnRule) -> _CellCheck:
    out_of_range = is_out_of_range(cell, rule.min_value, rule.max_value)
    if rule.cell_type not in _NUMBER_PATTERNS:
        out_of_range = matches(cell, DECIMAL_PATTERN) & out_of_range
    bounds = {"at least": rule.min_value, "at most": rule.max_value}
    constraints = (
        f"{label} {bound}" for label, bound in bounds.items() if bound is not None
    )
    return _CellCheck("RANGE", out_of_range, f"be {' and '.join(constraints)}")
