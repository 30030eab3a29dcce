"""Envelopes and records: parsing staged documents, flattening their data
arrays, attaching lineage and typing ticket records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.casts import PRICE_TYPE, to_price, wallclock_timestamp
from tidemark.functions.casts import strict as strict_cast
from tidemark.functions.json_fields import TICKET_FIELDS, json_kind, json_text_fields, parse_document
from tidemark.functions.hashing import pseudonym
from tidemark.functions.lineage import batch_id_from_path

# Typed ticket columns in Silver order; the payload's status becomes ticket_status.
TYPED_TICKET_COLUMNS = [
    "ticket_id",
    "event_id",
    "event_name",
    "venue",
    "category",
    "price",
    "currency",
    "ticket_status",
    "purchase_timestamp",
    "attendee_email_hash",
]


def scan_envelopes(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``doc`` (the content parsed as one JSON value, NULL when invalid),
    ``parsed``, ``top_kind`` and ``data`` (the data member as an array of
    variants, NULL when missing or not an array)."""
    doc = parse_document(F.col(content_col))
    return (
        files.withColumn("doc", doc)
        .withColumn("parsed", F.col("doc").isNotNull())
        .withColumn("top_kind", json_kind(F.col("doc")))
        .withColumn("data", F.try_variant_get(F.col("doc"), "$.data", "array<variant>"))
    )


def flatten_records(envelopes: DataFrame, keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """One row per element of each envelope's data array, with its 0-based
    ``record_pos`` and the element as a variant ``record``. Empty, missing or
    non-array data gives no rows; repeated elements are all kept."""
    return envelopes.select(*keep, F.posexplode("data").alias("record_pos", "record"))


def record_ticket_id(record: Column) -> Column:
    """The record's ticket_id as text; NULL when absent, JSON null or not an object."""
    return F.try_variant_get(record, "$.ticket_id", "string")


def attach_lineage(df: DataFrame, path_col: str, loaded_at: Column) -> DataFrame:
    """Add ``source_file`` (the stage-relative path), ``batch_id`` parsed from
    the path ('' when it has no 'batch_id=' segment) and ``loaded_at``."""
    return df.withColumn("source_file", F.col(path_col)).withColumn(
        "batch_id", batch_id_from_path(F.col(path_col))
    ).withColumn("loaded_at", loaded_at.cast("timestamp_ntz"))


def variant_project(
    df: DataFrame,
    text_col: str,
    fields: dict[str, tuple[str, str]],
    strict: bool = True,
) -> DataFrame:
    """Extract, type and rename members of a JSON record text column.

    ``fields`` maps each output name to (member name, Spark type). Members are
    matched by exact name; absent or JSON null gives NULL. A member that is
    present but cannot be typed fails the job when ``strict``, else is NULL.
    Strings are kept as written; ``timestamp_ntz`` keeps the written wall-clock
    time of ISO-8601 text (zone suffix ignored).
    """
    members = sorted({member for member, _ in fields.values()})
    parsed = df.withColumn("_members", json_text_fields(F.col(text_col), members))
    columns = []
    for name, (member, type_name) in fields.items():
        raw = F.col(f"_members.{member}")
        if type_name == "string":
            typed = raw
        elif type_name == "timestamp_ntz":
            typed = wallclock_timestamp(raw)
        else:
            typed = raw.try_cast(type_name)
        if strict and type_name != "string":
            typed = strict_cast(typed, raw, member, type_name)
        columns.append(typed.alias(name))
    return parsed.select(*[c for c in df.columns if c != "_members"], *columns)


# The ten ticket fields with their Silver names and types.
TICKET_PROJECTION = {
    "ticket_id": ("ticket_id", "string"),
    "event_id": ("event_id", "string"),
    "event_name": ("event_name", "string"),
    "venue": ("venue", "string"),
    "category": ("category", "string"),
    "price": ("price", PRICE_TYPE),
    "currency": ("currency", "string"),
    "ticket_status": ("status", "string"),
    "purchase_timestamp": ("purchase_timestamp", "timestamp_ntz"),
    "attendee_email_hash": ("attendee_email_hash", "string"),
}


def type_ticket_text(df: DataFrame, text_col: str, strict_casts: bool = True, drop_text: bool = True,
                     added: Sequence[str] = ()) -> DataFrame:
    """The ten ticket fields typed from a JSON record text column (see
    ``variant_project``); the payload's ``status`` becomes ``ticket_status``. Members
    named in ``added`` follow as text."""
    fields = TICKET_PROJECTION | {name: (name, "string") for name in added}
    typed = variant_project(df, text_col, fields, strict=strict_casts)
    return typed.drop(text_col) if drop_text else typed


def pseudonymize(df: DataFrame, col: str, length: int = 16) -> DataFrame:
    """Replace an identifier column with its unsalted SHA-256 hex prefix."""
    return df.withColumn(col, pseudonym(F.col(col), length))


def business_key(df: DataFrame, prefix: str, ts_col: str, seq_col: str, name: str = "business_key",
                 width: int = 6) -> DataFrame:
    """Add ``PREFIX-yyyyMMdd-000123`` keys from a date and a sequence number;
    longer numbers keep all their digits."""
    key = F.concat(
        F.lit(f"{prefix}-"), F.date_format(ts_col, "yyyyMMdd"), F.lit("-"), F.format_string(f"%0{width}d", F.col(seq_col))
    )
    return df.withColumn(name, key)


def cast_failures(records: DataFrame, record_col: str = "record", keep: Sequence[str] = ("file_path", "record_pos")) -> DataFrame:
    """One row per (record, field) whose present, non-null price or
    purchase_timestamp cannot be typed, with the raw JSON value as written."""
    checks = []
    for field, typer in (("price", to_price), ("purchase_timestamp", wallclock_timestamp)):
        raw = F.try_variant_get(F.col(record_col), f"$.{field}", "variant")
        text = F.try_variant_get(F.col(record_col), f"$.{field}", "string")
        failed = raw.isNotNull() & ~F.is_variant_null(raw) & typer(text).isNull()
        checks.append(
            F.when(failed, F.struct(F.lit(field).alias("field"), F.to_json(raw).alias("raw_value")))
        )
    exploded = records.select(
        *keep,
        record_ticket_id(F.col(record_col)).alias("ticket_id"),
        F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("_failure"),
    )
    return exploded.select(*keep, "_failure.field", "ticket_id", "_failure.raw_value")


__all__ = [
    "TICKET_FIELDS",
    "TYPED_TICKET_COLUMNS",
    "attach_lineage",
    "business_key",
    "pseudonymize",
    "cast_failures",
    "flatten_records",
    "record_ticket_id",
    "scan_envelopes",
    "type_ticket_text",
    "variant_project",
]
