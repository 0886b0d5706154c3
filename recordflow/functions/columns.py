"""Helpers for building Column expressions from configuration."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column or field name with backticks so it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Build a CASE WHEN expression from one or more ``(condition, result)`` pairs, defaulting to null."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr


def switch(value: Column, branches: Mapping[Any, Any]) -> Column:
    """Return the literal or Column that ``branches`` maps ``value`` to, or null if there is no match."""
    return first_match((value == key, result) for key, result in branches.items())


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose conditions are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def without_whole_stage_codegen(value: Column) -> Column:
    """Return ``value`` unchanged, but exclude its projection from whole-stage code generation.

    Whole-stage codegen turns a very large expression into one method that is too long for the JVM to JIT-compile, which
    is several times slower than many short methods. Spark skips it for any projection that contains a lambda.
    """
    return F.when(F.exists(F.lit([True]), lambda x: x), value)
