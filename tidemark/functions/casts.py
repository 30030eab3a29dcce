"""Typing payload text: prices, wall-clock timestamps and plain decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time, optional fraction, optional Z or numeric offset.
# Group 1 is the wall-clock part that is kept.
ISO_WALLCLOCK = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"

# Optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"

PRICE_TYPE = "decimal(10,2)"


def to_price(text: Column) -> Column:
    """decimal(10,2) from a JSON number or numeric text, rounded half-up.

    NULL when the text is not numeric or needs more than 8 integer digits.
    """
    return text.try_cast(PRICE_TYPE)


def wallclock_timestamp(text: Column) -> Column:
    """timestamp_ntz holding the date-time written in ISO-8601 text.

    A trailing ``Z`` or offset is ignored, so the written wall-clock time is kept.
    NULL when the text is not an ISO-8601 date-time.
    """
    local = F.regexp_extract(text, ISO_WALLCLOCK, 1)
    return F.when(local != "", local.try_cast("timestamp_ntz"))


def plain_decimal(text: Column, type_name: str = "decimal(18,2)") -> Column:
    """A number from text with surrounding blanks removed: optional '-', digits,
    optional fraction. Anything else, '' and NULL give NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(type_name))


def strict(typed: Column, raw: Column, field: str, type_name: str) -> Column:
    """``typed``, but fail the job when ``raw`` is present and could not be typed."""
    message = F.concat(F.lit(f"cannot cast {field} to {type_name}: "), raw)
    return F.when(raw.isNotNull() & typed.isNull(), F.raise_error(message).cast(type_name)).otherwise(typed)
