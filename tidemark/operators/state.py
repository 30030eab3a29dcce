"""Load-state tables: per-entity extraction cursors and per-batch audit rows.

Each operator takes a DataFrame of changes, so one job covers any number of
entities and batches, and returns the new table contents for a new snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.functions.timeparse import iso_instant_utc

AUDIT_COLUMNS = [
    "batch_id",
    "source_name",
    "entity_name",
    "stage_path",
    "run_id",
    "status",
    "record_count_expected",
    "record_count_loaded",
    "created_at",
    "updated_at",
    "error_message",
]

READY = "BRONZE_COMPLETE"
FAILED = "FAILED"
UPLOADED = "UPLOADED"
PENDING = "PENDING"


def audit_trail(audit: DataFrame) -> DataFrame:
    """Audited batches newest first with status and counts, numbered from 1."""
    from tidemark.operators.dedup import sequence_numbers

    cols = ["batch_id", "status", "record_count_expected", "record_count_loaded", "created_at"]
    order = [
        F.col("created_at").desc_nulls_last(),
        F.col("batch_id").asc_nulls_first(),
        F.col("status").asc_nulls_first(),
        F.col("record_count_expected").asc_nulls_first(),
        F.col("record_count_loaded").asc_nulls_first(),
    ]
    return sequence_numbers(audit.select(*cols), [], order, "position").select("position", *cols)


def read_watermarks(entities: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Cursor text per entity (exact name match) and whether it needs a
    backfill: no row, a NULL cursor or ''."""
    names = entities.select("entity_name").distinct()
    joined = names.join(watermarks.select("entity_name", "last_watermark"), "entity_name", "left")
    backfill = F.col("last_watermark").isNull() | (F.col("last_watermark") == "")
    return joined.select("entity_name", "last_watermark", backfill.alias("is_backfill"))


def register_batches(audit: DataFrame, batches: DataFrame, now: dt.datetime) -> DataFrame:
    """Add one UPLOADED row per batch of ``batches`` (batch_id, entity_name and
    optionally record_count_expected, run_id) not yet in the audit table.

    Existing rows are kept unchanged, so re-running on the output adds nothing.
    """
    dot = F.instr("entity_name", ".")
    source = F.when(dot > 0, F.substring_index("entity_name", ".", 1)).otherwise(F.col("entity_name"))
    rest = F.when(dot > 0, F.substr(F.col("entity_name"), dot + 1)).otherwise(F.col("entity_name"))
    expected = batches["record_count_expected"] if "record_count_expected" in batches.columns else F.lit(None)
    run_id = batches["run_id"] if "run_id" in batches.columns else F.lit(None)
    new = batches.join(audit.select("batch_id").distinct(), "batch_id", "left_anti").select(
        "batch_id",
        source.alias("source_name"),
        "entity_name",
        F.concat(rest, F.lit("/batch_id="), F.col("batch_id"), F.lit("/")).alias("stage_path"),
        run_id.cast("string").alias("run_id"),
        F.lit(UPLOADED).alias("status"),
        expected.cast("bigint").alias("record_count_expected"),
        F.lit(None).cast("bigint").alias("record_count_loaded"),
        ntz(now).alias("created_at"),
        ntz(now).alias("updated_at"),
        F.lit(None).cast("string").alias("error_message"),
    )
    return audit.select(*AUDIT_COLUMNS).unionByName(new)


def net_status_updates(updates: DataFrame) -> DataFrame:
    """Reduce status reports to one net change per batch: applying the reports
    in (reported_at, update_id) order equals applying the net change once.

    The last report sets status, error and time; the count is the last
    non-NULL reported count (NULL keeps the old one).
    """
    order = F.struct("reported_at", "update_id")
    last = F.max_by(F.struct("status", "error_message", "reported_at"), order)
    last_count = F.max_by("record_count", F.when(F.col("record_count").isNotNull(), order))
    return updates.groupBy("batch_id").agg(
        last.alias("_last"), last_count.alias("record_count"), F.max(order).alias("_order")
    ).select(
        "batch_id",
        F.col("_last.status").alias("status"),
        F.col("_last.error_message").alias("error_message"),
        F.col("_last.reported_at").alias("reported_at"),
        "record_count",
        F.col("_order.update_id").alias("update_id"),
    )


def update_batch_status(audit: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply status reports to every audit row with the same batch_id: status,
    error (NULL clears it) and time from the last report, count from the last
    non-NULL count. Unknown batches are ignored; no row is added or removed."""
    net = net_status_updates(updates).select(
        "batch_id",
        F.col("status").alias("_status"),
        F.col("error_message").alias("_error"),
        F.col("reported_at").alias("_reported_at"),
        F.col("record_count").alias("_count"),
        F.lit(True).alias("_matched"),
    )
    joined = audit.join(net, "batch_id", "left")
    matched = F.col("_matched").isNotNull()
    return joined.select(
        "batch_id",
        "source_name",
        "entity_name",
        "stage_path",
        "run_id",
        F.when(matched, F.col("_status")).otherwise(F.col("status")).alias("status"),
        "record_count_expected",
        F.when(matched, F.coalesce("_count", "record_count_loaded"))
        .otherwise(F.col("record_count_loaded"))
        .cast("bigint")
        .alias("record_count_loaded"),
        "created_at",
        F.when(matched, F.col("_reported_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(matched, F.col("_error")).otherwise(F.col("error_message")).alias("error_message"),
    )


def batch_readiness(batches: DataFrame, audit: DataFrame) -> DataFrame:
    """Per batch: 'ready' if any audit row is BRONZE_COMPLETE, else 'failed'
    (with the latest failure's error) if any is FAILED, else 'waiting'."""
    failed_order = F.when(F.col("status") == FAILED, F.struct("updated_at", "error_message"))
    per_batch = audit.groupBy("batch_id").agg(
        F.max(F.col("status") == READY).alias("_ready"),
        F.max(F.col("status") == FAILED).alias("_failed"),
        F.max_by("error_message", failed_order).alias("_error"),
    )
    joined = batches.select("batch_id").distinct().join(per_batch, "batch_id", "left")
    state = F.when(F.col("_ready"), "ready").when(F.col("_failed"), "failed").otherwise("waiting")
    return joined.select(
        "batch_id", state.alias("state"), F.when(state == "failed", F.col("_error")).alias("error_message")
    )


def cursor_instant(text: str) -> F.Column:
    """UTC instant of a cursor text; NULL for '', NULL or unparseable text."""
    return iso_instant_utc(F.col(text))


def advance_watermarks(
    watermarks: DataFrame, proposals: DataFrame, audit: DataFrame, now: dt.datetime
) -> DataFrame:
    """Move each entity's cursor to its newest proposal whose batch reached
    Bronze, never backwards. Adds ``advanced``."""
    complete = audit.filter(F.col("status") == READY).select("batch_id").distinct()
    applicable = (
        proposals.join(complete, "batch_id", "left_semi")
        .withColumn("_instant", cursor_instant("proposed_watermark"))
        .filter(F.col("_instant").isNotNull())
    )
    best = applicable.groupBy("entity_name").agg(
        F.max_by(
            F.struct("proposed_watermark", "batch_id", "_instant"), F.struct("_instant", "proposal_id")
        ).alias("_best")
    )
    current = watermarks.withColumn("_current", cursor_instant("last_watermark"))
    joined = current.join(best, "entity_name", "full_outer")
    advanced = F.col("_best").isNotNull() & (
        F.col("_current").isNull() | (F.col("_best._instant") > F.col("_current"))
    )
    return joined.select(
        "entity_name",
        F.when(advanced, F.col("_best.proposed_watermark")).otherwise(F.col("last_watermark")).alias("last_watermark"),
        F.when(advanced, F.col("_best.batch_id")).otherwise(F.col("last_batch_id")).alias("last_batch_id"),
        F.when(advanced, ntz(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        advanced.alias("advanced"),
    )
