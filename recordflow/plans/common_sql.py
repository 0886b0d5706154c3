"""DuckDB SQL expression builders shared by the reference queries."""


def is_blank(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is null, empty or only ASCII whitespace."""
    return rf"regexp_full_match(coalesce({expr}, ''), '[ \t\n\v\f\r]*')"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace."""
    return rf"regexp_replace({expr}, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')"


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD date, evaluating to null for invalid input."""
    return rf"if(regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001', try_cast({expr} AS DATE), NULL)"


def concat_sorted_distinct(expr: str) -> str:
    """Return SQL that aggregates a group's distinct non-null values into a sorted, comma-separated string."""
    return f"coalesce(string_agg(DISTINCT {expr}, ',' ORDER BY {expr}), '')"
