"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from tidemark.functions.json_fields import (
    TICKET_FIELDS,
    json_kind,
    json_text_fields,
    parse_document,
    payload_member_names,
    ticket_fields,
)
from tidemark.functions.casts import (
    plain_decimal,
    strict,
    to_price,
    wallclock_timestamp,
)
from tidemark.functions.hashing import pseudonym
from tidemark.functions.literals import ntz

__all__ = [
    "TICKET_FIELDS",
    "json_kind",
    "json_text_fields",
    "ntz",
    "parse_document",
    "payload_member_names",
    "plain_decimal",
    "pseudonym",
    "strict",
    "ticket_fields",
    "to_price",
    "wallclock_timestamp",
]
