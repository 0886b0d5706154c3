"""Transforms available to mapping rules, implemented as built-in Spark expressions.

Arguments are validated when a rule is parsed. Patterns and type-dependent values are validated when the plan is built,
so an invalid configuration fails before any row is processed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from recordflow.config import ConfigError, validate_choice
from recordflow.functions.constants import (
    INTEGER_BITS,
    finite_number,
    typed_literal,
    whole_number,
)
from recordflow.functions.patterns import check_regex, check_time_pattern
from recordflow.functions.text import WHITESPACE, trimmed


class SourceColumn(NamedTuple):
    """A transform's input column and its data type."""

    column: Column
    data_type: DataType

    def as_double(self) -> Column:
        """Cast the column to double. Non-numeric strings become null."""
        return self.column.try_cast("double")

    def as_number(self) -> Column:
        """Return the column unchanged if it is numeric, otherwise cast it to double."""
        return (
            self.column if isinstance(self.data_type, NumericType) else self.as_double()
        )


def _parse_divisor(text: str) -> float:
    if (value := finite_number(text)) == 0:
        raise ValueError("the divisor is zero")
    return value


def _safe_abs(source: SourceColumn) -> Column:
    """Return the absolute value, or null for an integer type's minimum value, which would overflow."""
    if bits := INTEGER_BITS.get(source.data_type):
        return F.when(source.column >= 1 - 2 ** (bits - 1), F.abs(source.column))
    return F.abs(source.as_number())


def _replace(source: SourceColumn, pattern: str, replacement: str) -> Column:
    check_regex(pattern, replacement)
    return F.regexp_replace(source.column, pattern, replacement)


def _concat_fields(_: SourceColumn | None, *arguments: str) -> Column:
    *fields, separator = arguments
    return F.concat_ws(separator, *fields)


def _coalesce_fields(source: SourceColumn, *arguments: str) -> Column:
    *fields, default = arguments
    return F.coalesce(source.column, *fields, typed_literal(default, source.data_type))


def _format_timestamp_ntz(timestamp: Column, pattern: str) -> Column:
    """Format a timestamp without a time zone.

    ``date_format`` uses the session time zone, which shifts timestamps that fall in a daylight saving gap. Only those
    rows fall back to the slower JSON writer, which applies no time zone conversion.
    """
    exists_in_session_tz = (
        timestamp.cast("timestamp_ltz").cast("timestamp_ntz") == timestamp
    )
    json_text = F.to_json(
        F.struct(timestamp.alias("time")), {"timestampNTZFormat": pattern}
    )
    return F.when(exists_in_session_tz, F.date_format(timestamp, pattern)).otherwise(
        F.get_json_object(json_text, "$.time")
    )


def _format_time(source: SourceColumn, pattern: str) -> Column:
    check_time_pattern(pattern)
    if source.data_type == TimestampType():
        return F.date_format(source.column, pattern)
    return _format_timestamp_ntz(source.column.try_cast("timestamp_ntz"), pattern)


def _parse_time(source: SourceColumn, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse a timestamp, returning null unless it round-trips through ``pattern`` and its year is 1 to 9999."""
    check_time_pattern(pattern, parses=True)
    text = source.column.cast("string")
    fmt = F.lit(pattern)
    timestamp = F.when(
        F.year(F.try_to_timestamp(text, fmt)).between(1, 9999),
        F.to_timestamp_ntz(text, fmt),
    )
    return F.when(_format_timestamp_ntz(timestamp, pattern) == text, timestamp)


def _parse_date(source: SourceColumn, pattern: str = "yyyy-MM-dd") -> Column:
    return _parse_time(source, pattern).cast("date")


@dataclass(frozen=True)
class _TransformSignature:
    """A transform's expression builder and argument syntax.

    ``parameters`` holds one converter per argument. ``free_text`` treats everything after the name as one argument,
    including colons. ``min_fields``, if set, is the minimum number of field names before the last argument.
    """

    build: Callable[..., Column]
    parameters: tuple[Callable[[str], Any], ...] = ()
    free_text: bool = False
    optional: bool = False
    min_fields: int | None = None
    reads_source: bool = True

    def convert(self, arguments: Sequence[str]) -> tuple:
        """Validate the argument count and convert each argument. Transforms without parameters ignore arguments."""
        if not self.parameters or (self.optional and not arguments):
            return ()
        if self.min_fields is not None and len(arguments) > self.min_fields:
            return tuple(arguments)
        if self.min_fields is not None or len(arguments) != len(self.parameters):
            raise ValueError("wrong number of arguments")
        return tuple(
            convert(argument) for convert, argument in zip(self.parameters, arguments)
        )


# Supported transforms and their aliases, keyed by lowercase name.
_SIGNATURES = {
    "tolowercase": _TransformSignature(lambda source: F.lower(source.column)),
    "touppercase": _TransformSignature(lambda source: F.upper(source.column)),
    "trim": _TransformSignature(lambda source: trimmed(source.column)),
    "removespaces": _TransformSignature(
        lambda source: F.regexp_replace(source.column, f"[{WHITESPACE}]+", "")
    ),
    "substring": _TransformSignature(
        lambda source, *span: F.substring(source.column, *span),
        (whole_number, whole_number),
    ),
    "replace": _TransformSignature(_replace, (str, str)),
    "concat": _TransformSignature(
        _concat_fields, (str,), min_fields=1, reads_source=False
    ),
    "multiply": _TransformSignature(
        lambda source, factor: source.as_double() * factor, (finite_number,)
    ),
    "divide": _TransformSignature(
        lambda source, divisor: source.as_double() / divisor, (_parse_divisor,)
    ),
    "add": _TransformSignature(
        lambda source, amount: source.as_double() + amount, (finite_number,)
    ),
    "subtract": _TransformSignature(
        lambda source, amount: source.as_double() - amount, (finite_number,)
    ),
    "round": _TransformSignature(
        lambda source, scale: F.round(source.as_number(), scale), (whole_number,)
    ),
    "abs": _TransformSignature(_safe_abs),
    "dateformat": _TransformSignature(_format_time, (str,), free_text=True),
    "todate": _TransformSignature(_parse_date, (str,), free_text=True, optional=True),
    "totimestamp": _TransformSignature(
        _parse_time, (str,), free_text=True, optional=True
    ),
    "whennull": _TransformSignature(_coalesce_fields, (str,), free_text=True),
    "coalesce": _TransformSignature(_coalesce_fields, (str,), min_fields=0),
}
_ALIASES = {"lowercase": "tolowercase", "uppercase": "touppercase"}


@dataclass(frozen=True)
class Transform:
    """A named transform with validated arguments."""

    name: str
    arguments: tuple

    @classmethod
    def of(cls, text: str, arguments: Sequence[str] | None = None) -> "Transform":
        """Parse ``name:argument:...``. Pass ``arguments`` separately if there are several and one contains a colon."""
        raw_name, colon, raw_arguments = text.partition(":")
        name = validate_choice(
            _ALIASES.get(raw_name.lower(), raw_name.lower()), _SIGNATURES, "transform"
        )
        signature = _SIGNATURES[name]
        if arguments is None:
            arguments = (
                raw_arguments.split(":", 0 if signature.free_text else -1)
                if colon
                else []
            )
        try:
            return cls(
                name, signature.convert([str(argument) for argument in arguments])
            )
        except ValueError as error:
            raise ConfigError(f"Invalid transform '{text}': {error}") from error

    @property
    def reads_source(self) -> bool:
        """Whether the transform needs its rule's source column."""
        return _SIGNATURES[self.name].reads_source

    @property
    def fields(self) -> tuple[str, ...]:
        """Additional fields referenced by the arguments. These may be dotted paths."""
        return () if _SIGNATURES[self.name].min_fields is None else self.arguments[:-1]

    def __call__(self, source: SourceColumn | None) -> Column:
        return _SIGNATURES[self.name].build(source, *self.arguments)
