"""Parse user-entered filter conditions: term lists, numeric comparisons and date ranges.

A single filter value is parsed into a predicate that Spark pushes down to the scan. ``decode_filter_values`` applies
the same parsing rules to a DataFrame of saved filter values.
"""

import math
import operator
import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from recordflow.config import ConfigError, validate_choice
from recordflow.functions.columns import quoted
from recordflow.functions.text import WHITESPACE, matches, trimmed
from recordflow.functions.times import ISO_DATE_PATTERN, parse_iso_date

COMPARISONS = {
    "eq": operator.eq,
    "lt": operator.lt,
    "le": operator.le,
    "gt": operator.gt,
    "ge": operator.ge,
}

# User-facing validation error messages.
MISSING_VALUE = "Missing value"
INVALID_VALUE = "Invalid value"
NOT_A_NUMBER = "Expected a numeric value"
NOT_A_RANGE = "Expected two comma-separated date values"

_SECONDS_PER_DAY = 86_400
_NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _field_error(message: str, field: str) -> ConfigError:
    return ConfigError(f"{message} for field {field}")


def _parse_text(field: str, raw_value: str | None) -> str:
    if raw_value is None:
        raise _field_error(MISSING_VALUE, field)
    return raw_value.strip(WHITESPACE)


def _pieces(field: str, raw_value: str | None) -> list[str]:
    return list(
        filter(
            None,
            (
                token.strip(WHITESPACE)
                for token in _parse_text(field, raw_value).split(",")
            ),
        )
    )


@dataclass(frozen=True)
class Terms:
    """Matches values that exactly equal one of the terms."""

    terms: tuple[str, ...]

    @classmethod
    def listed(cls, field: str, raw_value: str | None) -> "Terms":
        """Parse a comma-separated list. An asterisk encodes a literal comma within a term; it is not a wildcard."""
        if not (tokens := _pieces(field, raw_value)):
            raise _field_error(INVALID_VALUE, field)
        return cls(tuple(token.replace("*", ",") for token in tokens))

    @classmethod
    def single(cls, field: str, raw_value: str | None) -> "Terms":
        """Parse the entire input as a single term."""
        return cls.listed(field, _parse_text(field, raw_value).replace(",", "*"))

    def holds(self, value: Column, data_type: DataType) -> Column:
        """Return a predicate that checks whether ``value``, cast to a string, is one of the terms."""
        return (value if data_type == StringType() else value.cast("string")).isin(
            *self.terms
        )


@dataclass(frozen=True)
class Number:
    """Matches values that satisfy a numeric comparison. NaN never matches."""

    comparison: str
    number: float

    @classmethod
    def of(
        cls, field: str, raw_value: str | None, comparison: str | None = None
    ) -> "Number":
        """Parse a finite, optionally signed number. The comparison defaults to ``eq``."""
        if not (text := _parse_text(field, raw_value)):
            raise _field_error(INVALID_VALUE, field)
        if not re.fullmatch(_NUMBER_PATTERN, text) or not math.isfinite(float(text)):
            raise _field_error(NOT_A_NUMBER, field)
        comparison = (
            "eq"
            if comparison is None
            else validate_choice(
                comparison, COMPARISONS, f"comparison for field {field}"
            )
        )
        return cls(comparison, float(text))

    def holds(self, value: Column, data_type: DataType) -> Column:
        """Return a predicate that compares ``value`` with the number. Non-numeric strings never match."""
        compare = COMPARISONS[self.comparison]
        if isinstance(data_type, IntegralType | DecimalType):
            return compare(value, self.number)
        value = _as_number(value, data_type)
        return compare(value, self.number) & ~F.isnan(value)


@dataclass(frozen=True)
class DateRange:
    """Matches values within an inclusive UTC date range. A reversed range matches nothing."""

    start: date
    end: date

    @classmethod
    def of(cls, field: str, raw_value: str | None) -> "DateRange":
        """Parse exactly two comma-separated dates in YYYY-MM-DD format."""
        tokens = _pieces(field, raw_value)
        if len(tokens) != 2 or not all(
            re.fullmatch(ISO_DATE_PATTERN, token) for token in tokens
        ):
            raise _field_error(NOT_A_RANGE, field)
        try:
            return cls(*map(date.fromisoformat, tokens))
        except ValueError as error:
            raise _field_error(NOT_A_RANGE, field) from error

    def holds(self, value: Column, data_type: DataType) -> Column:
        """Return a predicate that checks whether ``value`` is in the range. Unparseable strings never match."""
        if not isinstance(data_type, DateType | TimestampType | TimestampNTZType):
            data_type = TimestampNTZType()
            value = value.cast("string").try_cast(data_type)
        start_ts = F.lit(f"{self.start} 00:00:00Z")
        end_ts = F.lit(f"{self.end} 23:59:59.999999Z")
        return value.between(start_ts.cast(data_type), end_ts.cast(data_type))


Condition = Terms | Number | DateRange


def build_path_predicate(
    schema: StructType, path: str, condition: Condition
) -> Column | None:
    """Build a predicate for the field at a dotted ``path``, or return None if ``schema`` has no such field.

    A path through an array matches if any element matches. A null at any level never matches.
    """
    if (path_parts := _resolve_field_path(schema, path)) is None:
        return None
    return _build_nested_predicate(
        F.col(quoted(path_parts[0])),
        schema[path_parts[0]].dataType,
        path_parts[1:],
        condition,
    )


def list_field_paths(data_type: DataType) -> list[str]:
    """Return the dotted paths of all fields, including nested fields."""
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    fields = data_type if isinstance(data_type, StructType) else ()
    nested_paths = [
        f"{field.name}.{path}"
        for field in fields
        for path in list_field_paths(field.dataType)
    ]
    return [*(field.name for field in fields), *nested_paths]


def extract_path_values(schema: StructType, kind: str, path: str) -> Column:
    """Return an array of the values at ``path`` that a filter of the given ``kind`` could match.

    ``path`` must come from ``list_field_paths``. Each element is a struct with ``text`` set for term filters and
    ``number`` set otherwise. For date ranges, ``number`` is the number of UTC days since the Unix epoch.
    """

    def extract_values(
        value: Column, data_type: DataType, path_parts: list[str]
    ) -> Column:
        if isinstance(data_type, ArrayType):
            nested_values = F.transform(
                value,
                lambda element: extract_values(
                    element, data_type.elementType, path_parts
                ),
            )
            return F.coalesce(F.flatten(nested_values), F.array())
        if path_parts:
            return extract_values(
                value.getField(path_parts[0]),
                data_type[path_parts[0]].dataType,
                path_parts[1:],
            )
        text = (value if kind == "terms" else F.lit(None)).cast("string")
        number = (
            F.lit(None)
            if kind == "terms"
            else (_as_epoch_day if kind == "range" else _as_number)(value, data_type)
        )
        return F.array(
            F.struct(
                text.alias("text"),
                F.nanvl(number.cast("double"), F.lit(None)).alias("number"),
            )
        )

    root_name, *nested_names = _resolve_field_path(schema, path)
    path_values = extract_values(
        F.col(quoted(root_name)), schema[root_name].dataType, nested_names
    )
    return F.filter(
        path_values,
        lambda element: element.text.isNotNull() | element.number.isNotNull(),
    )


def _as_number(value: Column, data_type: DataType) -> Column:
    return (
        value
        if isinstance(data_type, NumericType)
        else value.cast("string").try_cast("double")
    )


def _as_epoch_day(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return F.floor(F.unix_seconds(value) / _SECONDS_PER_DAY)
    if not isinstance(data_type, DateType | TimestampNTZType):
        value = value.cast("string").try_cast("timestamp_ntz")
    return F.unix_date(value.cast("date"))


def _resolve_field_path(data_type: DataType, path: str) -> list[str] | None:
    """Split ``path`` into nested field names, which may themselves contain dots."""
    while isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    for field in data_type if isinstance(data_type, StructType) else ():
        if path == field.name:
            return [field.name]
        if path.startswith(f"{field.name}.") and (
            nested_names := _resolve_field_path(
                field.dataType, path[len(field.name) + 1 :]
            )
        ):
            return [field.name, *nested_names]
    return None


def _build_nested_predicate(
    value: Column, data_type: DataType, path_parts: list[str], condition: Condition
) -> Column:
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda element: _build_nested_predicate(
                element, data_type.elementType, path_parts, condition
            ),
        )
    if path_parts:
        return _build_nested_predicate(
            value.getField(path_parts[0]),
            data_type[path_parts[0]].dataType,
            path_parts[1:],
            condition,
        )
    return condition.holds(value, data_type)


def _filter_by_condition(df: DataFrame, field: str, condition: Condition) -> DataFrame:
    if (predicate := build_path_predicate(df.schema, field, condition)) is None:
        raise ConfigError(f"Unknown field {field}")
    return df.filter(predicate)


def filter_term(df: DataFrame, field: str, raw_value: str | None) -> DataFrame:
    """Keep rows where ``field`` equals a single user-entered term."""
    return _filter_by_condition(df, field, Terms.single(field, raw_value))


def filter_terms(df: DataFrame, field: str, raw_value: str | None) -> DataFrame:
    """Keep rows where ``field`` is in a user-entered, comma-separated list."""
    return _filter_by_condition(df, field, Terms.listed(field, raw_value))


def filter_numeric(
    df: DataFrame, field: str, comparison: str, raw_value: str | None
) -> DataFrame:
    """Filter rows by comparing ``field`` with a user-entered number using ``eq``, ``lt``, ``le``, ``gt`` or ``ge``."""
    return _filter_by_condition(df, field, Number.of(field, raw_value, comparison))


def filter_date_range(df: DataFrame, field: str, raw_value: str | None) -> DataFrame:
    """Keep rows where ``field`` falls within a user-entered, inclusive date range."""
    return _filter_by_condition(df, field, DateRange.of(field, raw_value))


def decode_filter_values(filters: DataFrame) -> DataFrame:
    """Parse each row's ``raw_value`` according to its ``kind``: ``terms``, ``number`` or ``range``.

    Adds a ``problem`` column with the validation error, if any. Valid rows get their parsed value in ``terms``,
    ``number_value``, or ``start_date`` and ``end_date``.
    """
    raw_value = F.col("raw_value")
    tokens = F.col("_pieces")
    text = trimmed(raw_value)
    number = trimmed(raw_value).try_cast("double")
    is_terms, is_number, is_range = (
        F.col("kind") == kind for kind in ("terms", "number", "range")
    )
    parsed_columns = {
        "terms": F.when(
            is_terms, F.transform(tokens, lambda token: F.translate(token, "*", ","))
        ),
        "number_value": F.when(
            is_number & matches(text, _NUMBER_PATTERN) & (F.abs(number) < math.inf),
            number,
        ),
        "start_date": F.when(is_range, parse_iso_date(F.get(tokens, 0))),
        "end_date": F.when(is_range, parse_iso_date(F.get(tokens, 1))),
    }
    error_message = (
        F.when(raw_value.isNull(), MISSING_VALUE)
        .when(
            is_range
            & ((F.size(tokens) != 2) | F.isnull("start_date") | F.isnull("end_date")),
            NOT_A_RANGE,
        )
        .when(
            (is_terms & (F.size(tokens) == 0)) | (is_number & (text == "")),
            INVALID_VALUE,
        )
        .when(is_number & F.isnull("number_value"), NOT_A_NUMBER)
    )
    return (
        filters.withColumn(
            "_pieces", F.array_remove(F.transform(F.split(raw_value, ","), trimmed), "")
        )
        .withColumns(parsed_columns)
        .withColumn("problem", error_message)
        .withColumns(
            {name: F.when(F.isnull("problem"), F.col(name)) for name in parsed_columns}
        )
        .drop("_pieces")
    )
