"""Sortable event IDs.

A hybrid logical clock (HLC) ID is ``TTTTTTTTTTTT-CCCC-PPPP-XXXXXXXXXXXX`` in uppercase hex: epoch milliseconds, a
logical counter, the publisher code and a tie-breaker. Fields are fixed-width, so lexicographic order is event order.
Tie-breakers are derived deterministically from the event key, so a retried task produces the same IDs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.functions.text import matches
from recordflow.functions.times import from_epoch_millis

PUBLISHER_CODE = "[0-9A-F]{4}"
HLC_ID = "[0-9A-F]{12}-[0-9A-F]{4}-[0-9A-F]{4}-[0-9A-F]{12}"
MAX_MILLIS = 2**48 - 1

# Crockford's Base32 alphabet, used to encode ULIDs.
ULID_ALPHABET = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"


def hlc_id(millis: Column, counter: Column, publisher: Column, key: Column) -> Column:
    """Build an HLC ID from an event's clock state, publisher code and unique key."""
    publisher_error = F.raise_error(
        F.format_string("The publisher code %s is not 4 hex digits", publisher)
    )
    return F.concat_ws(
        "-",
        _encode_hex_field(millis, 12, "time"),
        _encode_hex_field(counter, 4, "counter"),
        F.when(matches(publisher, PUBLISHER_CODE), publisher).otherwise(
            publisher_error
        ),
        F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(key), 16)), 12, "0"),
    )


def is_well_formed(event_id: Column) -> Column:
    """Check whether the entire string is a valid HLC ID; never null. The decoders below require valid IDs."""
    return matches(event_id, HLC_ID).eqNullSafe(True)


def id_millis(event_id: Column) -> Column:
    """Extract the ID's timestamp as epoch milliseconds."""
    return F.conv(event_id.substr(1, 12), 16, 10).cast("bigint")


def id_time(event_id: Column) -> Column:
    """Extract the ID's timestamp."""
    return from_epoch_millis(id_millis(event_id))


def id_date(event_id: Column) -> Column:
    """Extract the UTC date of the ID's timestamp."""
    return id_time(event_id).cast("date")


def id_counter(event_id: Column) -> Column:
    """Extract the ID's logical counter."""
    return F.conv(event_id.substr(14, 4), 16, 10).cast("int")


def id_publisher(event_id: Column) -> Column:
    """Extract the ID's publisher code."""
    return event_id.substr(19, 4)


def id_prefix(event_id: Column) -> Column:
    """Return the ID without its tie-breaker."""
    return event_id.substr(1, 22)


def id_tie_breaker(event_id: Column) -> Column:
    """Extract the ID's tie-breaker (the last field)."""
    return event_id.substr(24, 12)


def with_priority(event_id: Column, priority: Column, digits: int = 1) -> Column:
    """Overwrite the publisher code's leading hex ``digits`` with ``priority`` to break ties on time and counter."""
    return F.overlay(event_id, _encode_hex_field(priority, digits, "priority"), 19)


def id_bounds(start_millis: int, end_millis: int) -> tuple[str, str]:
    """Return the minimum and maximum possible IDs for an inclusive range of epoch milliseconds."""
    if not (0 <= start_millis <= MAX_MILLIS and 0 <= end_millis <= MAX_MILLIS):
        raise ConfigError(
            "Event IDs hold no times before 1970 or beyond 48 bits of milliseconds"
        )
    return (
        f"{start_millis:012X}-0000-0000-{'0' * 12}",
        f"{end_millis:012X}-FFFF-FFFF-{'F' * 12}",
    )


def derived_publisher_code(data_center: Column, host: Column) -> Column:
    """Derive a publisher code from the data center number and a 12-bit hostname hash, so no registry is needed."""
    return F.concat(
        _encode_hex_field(data_center, 1, "data center number"),
        F.hex(F.unhex(F.md5(host))).substr(1, 3),
    )


def ulid(millis: Column, key: Column) -> Column:
    """Build a ULID whose last 80 bits are a 16-bit hash and the full 64-bit ``key``, so distinct keys never collide."""
    key = key.cast("bigint")
    hash_and_key_high_bits = F.shiftleft(F.xxhash64(key), 4).bitwiseOR(
        F.shiftrightunsigned(key, 60)
    )
    validated_millis = _validate_field_range(millis, MAX_MILLIS, "time")
    return F.concat(
        _encode_base32(validated_millis, 10),
        _encode_base32(hash_and_key_high_bits, 4),
        _encode_base32(key, 12),
    )


def _encode_base32(value: Column, width: int) -> Column:
    """Encode a number in Crockford's Base32, keeping the ``width`` least significant digits."""
    alphabet = F.split(F.lit(ULID_ALPHABET), "")
    five_bit_mask = F.lit(31)
    digits = (
        F.shiftright(value, 5 * position).bitwiseAND(five_bit_mask)
        for position in reversed(range(width))
    )
    return F.concat(*(F.get(alphabet, digit) for digit in digits))


def _encode_hex_field(value: Column, width: int, field_name: str) -> Column:
    return F.lpad(
        F.hex(_validate_field_range(value, 16**width - 1, field_name)), width, "0"
    )


def _validate_field_range(value: Column, max_value: int, field_name: str) -> Column:
    """Return ``value``, failing the job if it is out of range, since a truncated field would sort incorrectly."""
    message = F.format_string(
        f"The {field_name} %s overflows its ID field (0 to {max_value})", value
    )
    return F.when(value.between(0, max_value), value).otherwise(F.raise_error(message))
