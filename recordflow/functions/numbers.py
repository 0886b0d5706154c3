"""Exact arithmetic, mainly for numeric strings that may exceed the precision of any numeric type."""

import math
import operator
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.columns import any_of
from recordflow.functions.text import matches

INTEGER_PATTERN = "-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"

# Maximum number of digits before the decimal point in a finite double.
_MAX_INTEGER_DIGITS = 309


def div(dividend: Column, divisor: Any) -> Column:
    """Perform integer division, truncating toward zero. Unlike ``/``, this never converts to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def parse_exact_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal string as ``decimal(precision, scale)``, returning null if it would round or overflow."""
    fits_scale = matches(text, rf"-?[0-9]+(?:\.[0-9]{{0,{scale}}}0*)?")
    return F.when(fits_scale, text.try_cast(f"decimal({precision}, {scale})"))


def parse_exact_bigint(text: Column) -> Column:
    """Parse a decimal string as ``bigint``, returning null if it isn't an integer or would overflow."""
    return parse_exact_decimal(text, 19, 0).try_cast("bigint")


def is_out_of_range(
    text: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Check whether a valid decimal string is below ``min_value`` or above ``max_value``. None means unbounded.

    Values are compared as doubles unless they round to the bound itself. In that case their zero-padded digits are
    compared instead, so the result is exact at any precision.
    """
    rounded = text.try_cast("double")
    is_negative = text.startswith("-")
    digits = _zero_pad_digits(text)

    def violates_bound(bound: float, compare) -> Column:
        if not math.isfinite(bound):
            return F.lit(compare(0, bound))
        integer_part, _, fractional_part = format(
            Decimal(str(abs(bound))), "f"
        ).partition(".")
        bound_digits = integer_part.zfill(_MAX_INTEGER_DIGITS) + fractional_part.rstrip(
            "0"
        )
        exact_comparison = F.when(is_negative, compare(bound_digits, digits)).otherwise(
            compare(digits, bound_digits)
        )
        return F.when(rounded == bound, exact_comparison).otherwise(
            compare(rounded, bound)
        )

    bounds = [(min_value, operator.lt), (max_value, operator.gt)]
    return any_of(
        violates_bound(float(bound), compare)
        for bound, compare in bounds
        if bound is not None
    )


def _zero_pad_digits(text: Column) -> Column:
    """Strip the sign and decimal point, and zero-pad so the digits sort lexicographically by absolute value."""
    integer_part = F.ltrim(F.substring_index(text, ".", 1), F.lit("-0"))
    fractional_part = F.regexp_extract(text, r"\.([0-9]*[1-9])", 1)
    return F.concat(F.lpad(integer_part, _MAX_INTEGER_DIGITS, "0"), fractional_part)
