"""Typed reads of JSON leaves and feed-local time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherlake.feeds import FEED_ZONE

# An ISO-8601 date-time that names its offset (Z or +hh:mm); anything else is not an instant.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def iso_instant(text: Column) -> Column:
    """JSON time text -> TIMESTAMP instant; NULL unless it is ISO-8601 with an offset."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


# Numeric text is a plain decimal; type suffixes, hexadecimal, NaN and Infinity are no readings.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def as_double(text: Column) -> Column:
    """A JSON leaf read as text -> DOUBLE: numbers and decimal text convert, anything else is NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Whether a value is a number that can be calculated with: not NULL, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))   # NaN counts as greater than infinity


def whole_json(text: Column) -> Column:
    """Text that holds exactly one JSON value -> VARIANT, else NULL.

    The parser stops behind the first value, so the text is parsed as the first
    of two elements of an array: anything behind it then breaks the array or moves
    the second element, the text's own digest, which the text cannot hold.  The
    one-element ``transform`` parses once for all checks.
    """
    end = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), end, F.lit('"]')))
    first = F.transform(F.array(pair), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == end) & F.try_variant_get(v, "$[2]", "variant").isNull(),
        F.try_variant_get(v, "$[0]", "variant")))
    return F.element_at(first, 1)


def local_date(ts: Column, zone: str = FEED_ZONE) -> Column:
    """The feed-local calendar day of an instant."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def day_start_utc(day: Column, zone: str = FEED_ZONE) -> Column:
    """The instant at which a feed-local day starts."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)
