"""Date and time expressions. Timestamps are naive UTC, and results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.functions.numbers import div
from recordflow.functions.text import matches

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
EPOCH = datetime(1970, 1, 1)
MILLISECOND = timedelta(milliseconds=1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the datetime in the system time zone."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_epoch_millis(timestamp: Column) -> Column:
    """Floor a timestamp to epoch milliseconds. Counting from year 1 ensures pre-1970 values also round down."""
    return (
        div(timestamp - timestamp_literal(datetime.min), MILLISECOND)
        - (EPOCH - datetime.min) // MILLISECOND
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_literal(EPOCH) + millis * F.lit(MILLISECOND)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if it is invalid."""
    return F.when(matches(text, f"(?!0000){ISO_DATE_PATTERN}"), text.try_cast("date"))


def parse_ordinal_date(digits: Column) -> Column:
    """Parse a YYYYDDD ordinal date, returning null if it is missing or the day is out of range for the year."""
    year = digits.substr(1, 4).try_cast("int")
    day_of_year = digits.substr(5, 3).try_cast("int")
    date = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day_of_year - 1)
    return F.when((year > 0) & (F.year(date) == year), date)
