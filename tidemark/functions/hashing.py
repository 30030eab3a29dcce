"""Pseudonymising identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(text: Column, length: int = 16) -> Column:
    """First ``length`` lower-case hex digits of the unsalted SHA-256 of the
    text's UTF-8 bytes, as the vendor hashes attendee e-mail addresses."""
    return F.substring(F.sha2(text, 256), 1, length)
