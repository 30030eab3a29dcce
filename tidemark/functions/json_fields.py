"""Reading JSON text and documents.

Payload fields are read with one ``from_json`` per row and an all-string schema:
string members come back unquoted, numbers and nested values as their JSON text,
and an absent member or JSON ``null`` as SQL NULL. Member names match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The ten fields of a vendor ticket record, in their declared order.
TICKET_FIELDS = [
    "ticket_id",
    "event_id",
    "event_name",
    "venue",
    "category",
    "price",
    "currency",
    "status",
    "purchase_timestamp",
    "attendee_email_hash",
]


def _text_schema(fields: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in fields])


def json_text_fields(text: Column | str, fields: Sequence[str]) -> Column:
    """A struct of the named top-level members of a JSON object text, as text."""
    return F.from_json(F.col(text) if isinstance(text, str) else text, _text_schema(fields))


def ticket_fields(text: Column | str) -> Column:
    """The ten ticket fields of a JSON record text, as a struct of strings."""
    return json_text_fields(text, TICKET_FIELDS)


def payload_member_names(text: Column | str) -> Column:
    """Top-level member names of a JSON object text (NULL when not an object)."""
    return F.json_object_keys(F.col(text) if isinstance(text, str) else text)


def parse_document(text: Column | str) -> Column:
    """Parse a whole text as one JSON value into a variant; NULL when invalid.

    ``try_parse_json`` ignores what follows a complete value, such as a second document.
    Nothing but a single value is complete both as the only element of an array and as the
    only member of an object, so the text must parse inside both.
    """
    text = F.col(text) if isinstance(text, str) else text
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )
