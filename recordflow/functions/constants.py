"""Lossless conversion of configuration strings to Spark types."""

import math
import re
from datetime import UTC, date, datetime
from decimal import Context, Decimal, Inexact, InvalidOperation
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from recordflow.config import ConfigError
from recordflow.functions.times import to_naive_utc

# Supported type names for constants.
CONSTANT_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "integer": IntegerType(),
    "long": LongType(),
    "double": DoubleType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "bool": BooleanType(),
}

INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def whole_number(text: str, bits: int = 32) -> int:
    """Parse an integer with an optional sign, checking that it fits in ``bits`` bits."""
    if not re.fullmatch("[+-]?[0-9]+", text) or not -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1):
        raise ValueError(f"'{text}' is not a whole number of {bits} bits")
    return int(text)


def finite_number(text: str) -> float:
    """Parse a finite float, rejecting the underscores and non-ASCII digits that Python would accept."""
    if "_" in text or not text.isascii() or not math.isfinite(value := float(text)):
        raise ValueError(f"'{text}' is not a finite number")
    return value


def parse_typed_value(text: str, data_type: DataType) -> Any:
    """Parse ``text`` into a Python value that casts losslessly to ``data_type``."""
    try:
        return _convert(text, data_type)
    except (ValueError, ArithmeticError) as error:
        raise ConfigError(
            f"The value '{text}' doesn't fit type {data_type.simpleString()}"
        ) from error


def typed_literal(text: str, data_type: DataType) -> Column:
    """Convert ``text`` to a literal Column of ``data_type``."""
    value = F.lit(parse_typed_value(text, data_type))
    return value if data_type == NullType() else value.cast(data_type)


def _convert(text: str, data_type: DataType) -> Any:
    match data_type:
        case StringType() | NullType():
            return text
        case IntegralType():
            return whole_number(text, INTEGER_BITS[data_type])
        case DoubleType() | FloatType() if text in ("NaN", "Infinity", "-Infinity"):
            return float(text)
        case DoubleType():
            return finite_number(text)
        case FloatType() if abs(finite_number(text)) <= float(np.finfo(np.float32).max):
            return finite_number(text)
        case DecimalType(precision=precision, scale=scale) if Decimal(text).is_finite():
            exact_context = Context(prec=precision, traps=[Inexact, InvalidOperation])
            return Decimal(text).quantize(
                Decimal(1).scaleb(-scale), context=exact_context
            )
        case BooleanType() if text.lower() in ("true", "false"):
            return text.lower() == "true"
        case DateType():
            return date.fromisoformat(text).isoformat()
        case TimestampNTZType() | TimestampType():
            return (
                to_naive_utc(datetime.fromisoformat(text))
                .replace(tzinfo=UTC)
                .isoformat()
            )
    raise ValueError(text)
