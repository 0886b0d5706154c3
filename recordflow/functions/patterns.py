"""Validate regex and datetime patterns before a job starts. Spark would only fail when it evaluates the first row."""

from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from recordflow.config import ConfigError


@lru_cache
def check_regex(pattern: str, replacement: str = "") -> None:
    """Raise ``ConfigError`` if ``pattern`` isn't a valid Java regex or ``replacement`` is invalid for it."""
    # The empty alternative guarantees a match, which forces the replacement to be evaluated too.
    test_expr = F.array(
        F.regexp_replace(F.lit("a"), pattern, ""),
        F.regexp_replace(F.lit("a"), f"|{pattern}", replacement),
    )
    _validate_expression(
        test_expr,
        f"Invalid pattern '{pattern}'"
        + (f" or replacement '{replacement}'" if replacement else ""),
    )


@lru_cache
def check_time_pattern(pattern: str, parses: bool = False) -> None:
    """Validate that Spark can format timestamps with ``pattern`` and, if ``parses`` is set, also parse them."""
    formatted = F.date_format(F.timestamp_seconds(F.lit(0)), pattern)
    _validate_expression(
        F.try_to_timestamp(formatted, F.lit(pattern)) if parses else formatted,
        f"Invalid time pattern '{pattern}'",
    )


def _validate_expression(expression: Column, error_message: str) -> None:
    try:
        SparkSession.active().sql("VALUES (1)").select(
            expression.cast("string")
        ).collect()
    except (PySparkException, Py4JJavaError) as error:
        raise ConfigError(error_message) from error
