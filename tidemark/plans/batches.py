"""Jobs that follow batches through the layers: where their records ended up, how soon
they became visible, and taking failed batches out again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.functions.timeparse import seconds_between
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.merge import merge_upsert
from tidemark.operators.state import FAILED
from tidemark.plans.landed import payload_ticket_id
from tidemark.plans.tickets import (
    NON_REVENUE_STATUSES,
    SILVER_COLUMNS,
    gold_dim_events,
    gold_fact_revenue,
    newest_first,
    silver_fact_tickets,
    typed_versions,
)
from tidemark.session import scratch_dir
from tidemark.sources.tables import materialize_table, read_table

SNAPSHOT_EVERY = dt.timedelta(minutes=5)


def batch_record_accounting(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per batch: landed records, and how many of them are keyless, current in Silver,
    superseded there by another version, or counted as revenue.

    Keyless, current and superseded are counted apart, not derived from each other, so a
    ticket missing from Silver shows as a batch whose parts do not add up to ``landed``.
    """
    landed = bronze.groupBy("batch_id", payload_ticket_id().alias("ticket_id")).agg(F.count("*").alias("rows"))
    current = silver.select("ticket_id", F.col("batch_id").alias("_batch"), F.col("ticket_status").alias("_status"))
    joined = landed.join(current, "ticket_id", "left")
    is_current = F.coalesce(F.col("_batch") == F.col("batch_id"), F.lit(False))
    in_revenue = is_current & F.coalesce(~F.col("_status").isin(NON_REVENUE_STATUSES), F.lit(False))
    return joined.groupBy("batch_id").agg(
        F.sum("rows").alias("landed"),
        F.sum(F.when(F.col("ticket_id").isNull(), F.col("rows")).otherwise(0)).alias("keyless"),
        F.count_if(is_current).alias("current"),
        F.sum(F.when(F.col("_batch").isNotNull(), F.col("rows") - is_current.cast("bigint")).otherwise(0)).alias("superseded"),
        F.count_if(in_revenue).alias("in_revenue"),
    )


def batch_record_accounting_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record of each batch accounted for, from Bronze to revenue."""
    bronze = read_table(spark, tables_dir, "raw_tickets")
    silver = materialize_table(silver_fact_tickets(bronze), scratch_dir(spark, "warehouse"), "silver", "fact_tickets")
    return batch_record_accounting(bronze, silver)


def next_snapshot(loaded_at: Column, every: dt.timedelta = SNAPSHOT_EVERY) -> Column:
    """Time of the first snapshot at or after ``loaded_at``, counted from midnight."""
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), loaded_at)
    return F.timestamp_add("MICROSECOND", F.pmod(-micros, F.lit(every // dt.timedelta(microseconds=1))), loaded_at)


def silver_load_latency(audit: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per registered batch: its first registration, the first regular Silver snapshot that
    holds one of its tickets, and the seconds between them (NULL if there is none).

    Of a ticket's versions that load between two snapshots, only the newest is ever seen, so
    one grouping by ticket and snapshot finds what each snapshot adds.
    """
    versions = bronze.select("batch_id", "loaded_at", "source_file", "record_pos", payload_ticket_id().alias("ticket_id"))
    newest = F.max_by("batch_id", F.struct("loaded_at", "source_file", "record_pos", "batch_id"))
    added = (versions.filter(F.col("ticket_id").isNotNull())
             .groupBy("ticket_id", next_snapshot(F.col("loaded_at")).alias("snapshot_at")).agg(newest.alias("batch_id")))
    first_seen = added.groupBy("batch_id").agg(F.min("snapshot_at").alias("snapshot_at"))
    registered = audit.groupBy("batch_id").agg(F.min("created_at").alias("registered_at"))
    return registered.join(first_seen, "batch_id", "left").select(
        "batch_id", "registered_at", "snapshot_at",
        seconds_between(F.col("registered_at"), F.col("snapshot_at")).alias("latency_seconds"))


def silver_load_latency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a batch's registration until Silver, rebuilt every five minutes, shows it."""
    return silver_load_latency(read_table(spark, tables_dir, "batch_audit"), read_table(spark, tables_dir, "raw_tickets"))


def failed_batches(audit: DataFrame) -> DataFrame:
    """Ids of batches whose newest audit row says FAILED."""
    current = F.max_by("status", F.struct("updated_at", "created_at", "status"))
    return audit.groupBy("batch_id").agg(current.alias("status")).filter(F.col("status") == FAILED).select("batch_id")


def without_batches(bronze: DataFrame, silver: DataFrame, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take ``batches`` out of Silver: (their Silver rows, what replaces them).

    Only tickets that a removed batch supplied are looked up in Bronze again; their newest
    version from the other batches is the replacement. Other tickets keep their row.
    """
    removed = silver.join(batches, "batch_id", "left_semi")
    affected = removed.select(F.col("ticket_id").alias("_affected"))
    others = bronze.join(batches, "batch_id", "left_anti").join(affected, payload_ticket_id() == F.col("_affected"), "left_semi")
    return removed, latest_per_key(typed_versions(others), ["ticket_id"], newest_first()).select(*SILVER_COLUMNS)


def restore_after_failed_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets that Silver had from failed batches, with the version restored instead.

    The corrected Silver is a new snapshot, and both Gold tables are rebuilt from it.
    """
    root, bronze = scratch_dir(spark, "restore"), read_table(spark, tables_dir, "raw_tickets")
    silver = materialize_table(silver_fact_tickets(bronze), root, "silver", "fact_tickets")
    removed, found = without_batches(bronze, silver, failed_batches(read_table(spark, tables_dir, "batch_audit")))
    restored = materialize_table(found, root, "silver", "restored_tickets")
    kept = silver.join(removed.select("ticket_id"), "ticket_id", "left_anti").select(*silver.columns)
    corrected = materialize_table(merge_upsert(kept, restored, ["ticket_id"]), root, "silver", "fact_tickets")
    materialize_table(gold_dim_events(corrected), root, "gold", "dim_events")
    materialize_table(gold_fact_revenue(corrected), root, "gold", "fact_revenue")

    def version(rows: DataFrame, tag: str) -> DataFrame:
        return rows.select("ticket_id", F.col("batch_id").alias(f"{tag}_batch_id"),
                           F.col("ticket_status").alias(f"{tag}_status"), F.col("price").alias(f"{tag}_price"),
                           F.lit(True).alias(f"{tag}_found"))

    outcome = F.when(F.col("new_found"), "restored").otherwise("removed")
    return version(removed, "old").join(version(restored, "new"), "ticket_id", "left").select(
        "ticket_id", outcome.alias("outcome"), "old_batch_id", "new_batch_id", "old_status", "new_status", "old_price", "new_price")
