"""String expressions. Whitespace always means the six ASCII whitespace characters, excluding non-breaking spaces."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_not_blank(text: Column) -> Column:
    """Check whether ``text`` contains non-whitespace. Null yields null, which filters and ``when`` treat as false."""
    return F.ltrim(text, F.lit(WHITESPACE)) > ""


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    return ~is_not_blank(text).eqNullSafe(True)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``. Unlike with ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_literal(text: Column, delimiter: str) -> Column:
    """Split ``text`` on a literal delimiter, keeping empty strings."""
    return F.split(text, re.escape(delimiter))


def csv_line(cells: Column) -> Column:
    """Format an array of cells as a CSV line, quoting only cells that contain a comma or a double quote."""

    def needs_quotes(text: Column) -> Column:
        return text.contains(",") | text.contains('"')

    def format_cell(cell: Column) -> Column:
        quote = F.lit('"')
        return F.when(
            needs_quotes(cell),
            F.concat(quote, F.replace(cell, quote, F.lit('""')), quote),
        ).otherwise(cell)

    # Few rows need quoting, and checking the whole row is much cheaper than checking each cell.
    row_needs_quotes = needs_quotes(F.concat_ws("", cells))
    return F.concat_ws(
        ",", F.when(row_needs_quotes, F.transform(cells, format_cell)).otherwise(cells)
    )
