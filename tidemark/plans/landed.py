"""Reports over the landed-record (Bronze) table itself: deliveries, versions,
payload drift, replays, arrival rate and the insert-only view of the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.hashing import pseudonym
from tidemark.functions.json_fields import TICKET_FIELDS, json_text_fields, payload_member_names
from tidemark.functions.literals import ntz
from tidemark.operators.aggregates import batch_row_counts
from tidemark.operators.merge import merge_insert_new
from tidemark.plans.tickets import typed_versions
from tidemark.sources.tables import read_table

ARRIVAL_INTERVAL = "5 minutes"


def payload_ticket_id(text: str = "ticket_data") -> Column:
    """The payload's ticket_id as text; NULL when absent or JSON null."""
    return json_text_fields(F.col(text), ["ticket_id"])["ticket_id"]


def oldest_first() -> list[Column]:
    """Version order of landed rows: load time, file, position (ascending);
    the batch id settles full ties so numbering is repeatable."""
    return [F.col(c).asc_nulls_first() for c in ("loaded_at", "source_file", "record_pos", "batch_id")]


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_tickets")


def incremental_extract(df: DataFrame, ts_col: str, since: dt.datetime | None, until: dt.datetime,
                        backfill_days: int = 7) -> DataFrame:
    """Rows with ``since < ts <= until``; without a cursor ``since`` is
    ``until - backfill_days``. Adds ``next_cursor`` = ``until``."""
    lower = since if since is not None else until - dt.timedelta(days=backfill_days)
    return df.filter((F.col(ts_col) > ntz(lower)) & (F.col(ts_col) <= ntz(until))).withColumn(
        "next_cursor", ntz(until)
    )


def incremental_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run 'a' with a cursor (2025-10-01, 2025-10-15] and run 'b' as a 7-day
    backfill up to 2025-09-05."""
    bronze = _bronze(spark, tables_dir).select("batch_id", "source_file", "record_pos", "loaded_at")
    runs = [
        ("a", dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 15)),
        ("b", None, dt.datetime(2025, 9, 5)),
    ]
    parts = [
        incremental_extract(bronze, "loaded_at", since, until).select(F.lit(run).alias("run"), *bronze.columns, "next_cursor")
        for run, since, until in runs
    ]
    return parts[0].unionByName(parts[1])


def batch_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows held per audited batch, 0 when it landed nothing."""
    return batch_row_counts(_bronze(spark, tables_dir), read_table(spark, tables_dir, "batch_audit"))


def keyless_replays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless records landed more than once at the same file position."""
    keyless = _bronze(spark, tables_dir).filter(payload_ticket_id().isNull())
    return (
        keyless.groupBy("source_file", "record_pos")
        .agg(
            F.count("*").cast("bigint").alias("landings"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("landings") > 1)
    )


def duplicate_delivery_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets delivered more than once: deliveries, batches, distinct payloads."""
    keyed = _bronze(spark, tables_dir).withColumn("ticket_id", payload_ticket_id()).filter(
        F.col("ticket_id").isNotNull()
    )
    return (
        keyed.groupBy("ticket_id")
        .agg(
            F.count("*").cast("bigint").alias("deliveries"),
            F.count_distinct("batch_id").cast("bigint").alias("batches"),
            F.count_distinct("ticket_data").cast("bigint").alias("payload_versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .filter(F.col("deliveries") > 1)
    )


def ticket_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed version of each ticket numbered in load order, flagging
    status or price changes from the previous version."""
    versions = typed_versions(_bronze(spark, tables_dir))
    order = Window.partitionBy("ticket_id").orderBy(*oldest_first())
    numbered = versions.select(
        "ticket_id",
        F.row_number().over(order).alias("version"),
        "loaded_at",
        "ticket_status",
        "price",
        F.lag("ticket_status").over(order).alias("_prev_status"),
        F.lag("price").over(order).alias("_prev_price"),
    )
    changed = F.when(F.col("version") == 1, F.lit(False)).otherwise(
        ~F.col("ticket_status").eqNullSafe(F.col("_prev_status")) | ~F.col("price").eqNullSafe(F.col("_prev_price"))
    )
    return numbered.select("ticket_id", "version", "loaded_at", "ticket_status", "price", changed.alias("changed"))


def first_vs_latest_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose first landed version differs from the latest in status or price."""
    versions = typed_versions(_bronze(spark, tables_dir))
    order = F.struct("loaded_at", "source_file", "record_pos")
    values = F.struct("ticket_status", "price")
    ends = versions.groupBy("ticket_id").agg(
        F.min_by(values, order).alias("_first"), F.max_by(values, order).alias("_latest")
    )
    differs = ~F.col("_first.ticket_status").eqNullSafe(F.col("_latest.ticket_status")) | ~F.col(
        "_first.price"
    ).eqNullSafe(F.col("_latest.price"))
    return ends.filter(differs).select(
        "ticket_id",
        F.col("_first.ticket_status").alias("first_status"),
        F.col("_latest.ticket_status").alias("latest_status"),
        F.col("_first.price").alias("first_price"),
        F.col("_latest.price").alias("latest_price"),
    )


def payload_field_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload member names seen in landed records, how often and when."""
    fields = _bronze(spark, tables_dir).select(
        F.explode(F.array_distinct(payload_member_names("ticket_data"))).alias("field_name"), "loaded_at"
    )
    return fields.groupBy("field_name").agg(
        F.count("*").cast("bigint").alias("records"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    ).withColumn("known", F.col("field_name").isin(TICKET_FIELDS))


def arrival_interval(ts: Column) -> Column:
    """Start of the 5-minute interval (aligned to the hour) holding ``ts``."""
    return F.window(ts, ARRIVAL_INTERVAL).start


def arrival_rate_per_interval_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records, batches and keyless records per 5-minute load interval."""
    bronze = _bronze(spark, tables_dir).filter(F.col("loaded_at").isNotNull())
    return bronze.groupBy(arrival_interval(F.col("loaded_at")).alias("interval_start")).agg(
        F.count("*").cast("bigint").alias("records"),
        F.count_distinct("batch_id").cast("bigint").alias("batches"),
        F.count_if(payload_ticket_id().isNull()).cast("bigint").alias("keyless"),
    )


# An e-mail member of a JSON text; the group is its string as written, without quotes.
EMAIL_MEMBER = r'"attendee_email"\s*:\s*"((?:[^"\\]|\\.)*+)"'


def pseudonymize_payload(df: DataFrame, text_col: str = "ticket_data") -> DataFrame:
    """Rewrite JSON texts holding raw ``attendee_email`` strings, at any depth: each such
    member becomes ``attendee_email_hash`` with the vendor's 16-hex-digit hash of its own
    address. The rest of the text stays as written, also where it is no valid JSON."""
    text = F.col(text_col)
    addresses = F.regexp_extract_all(text, F.lit(EMAIL_MEMBER), F.lit(1))

    def hashed(written: Column) -> Column:
        plain = json_text_fields(F.concat(F.lit('{"a":"'), written, F.lit('"}')), ["a"])["a"]
        return F.concat(F.lit('"attendee_email_hash":"'), pseudonym(F.coalesce(plain, written)), F.lit('"'))

    members = F.transform(addresses, hashed)
    pieces = F.zip_with(F.split(text, EMAIL_MEMBER, -1), members, lambda before, member: F.concat(before, F.coalesce(member, F.lit(""))))
    # A plain substring test first, so only texts that can hold the member are searched.
    return df.withColumn(text_col, F.when(F.contains(text, F.lit('"attendee_email"')), F.array_join(pieces, "")).otherwise(text))


def pseudonymize_emails_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that carry a raw attendee e-mail, with its hash."""
    bronze = _bronze(spark, tables_dir)
    email = json_text_fields(F.col("ticket_data"), ["attendee_email"])["attendee_email"]
    return bronze.filter(email.isNotNull()).select(
        "batch_id", "source_file", "record_pos", "loaded_at", pseudonym(email).alias("attendee_email_hash")
    )


def first_wins_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an insert-only Bronze would hold: per ticket only the rows of the
    first load unit (file and load time) that delivered it; keyless rows stay."""
    rows = _bronze(spark, tables_dir).select(
        "batch_id", "source_file", "record_pos", "loaded_at", payload_ticket_id().alias("ticket_id")
    )
    kept = merge_insert_new(None, rows, "ticket_id", [F.col("loaded_at"), F.col("source_file")])
    return kept.select("batch_id", "source_file", "record_pos", "loaded_at", "ticket_id")
