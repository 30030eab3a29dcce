"""Jobs over the orchestration state: cursors, batch audit and status reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.literals import ntz
from tidemark.functions.timeparse import seconds_between
from tidemark.operators.aggregates import approx_quantiles
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import Rule, contract_report
from tidemark.operators.state import (
    AUDIT_COLUMNS,
    PENDING,
    UPLOADED,
    advance_watermarks,
    audit_trail,
    batch_readiness,
    cursor_instant,
    read_watermarks,
    register_batches,
    update_batch_status,
)
from tidemark.session import checkpoint_root, scratch_dir
from tidemark.sources.tables import read_table, write_snapshot

STATE_NOW = dt.datetime(2025, 11, 1)
WAIT_LIMIT_SECONDS = 600
BATCH_STATUSES = ["PENDING", "UPLOADED", "BRONZE_COMPLETE", "FAILED"]

STATE_RULES = [
    Rule("batch_audit", "batch_id", "not_null"),
    Rule("batch_audit", "batch_id", "unique"),
    Rule("batch_audit", "status", "accepted_values", tuple(BATCH_STATUSES)),
    Rule("watermarks", "entity_name", "not_null"),
    Rule("watermarks", "entity_name", "unique"),
    Rule("cursor_proposals", "proposed_watermark", "not_null"),
]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _snapshot_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    return spark.read.parquet(write_snapshot(df, scratch_dir(spark, label) + "/table"))


def read_watermarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor and backfill flag of every entity with cursor proposals."""
    return read_watermarks(_t(spark, tables_dir, "cursor_proposals"), _t(spark, tables_dir, "watermarks"))


def batches_to_register(proposals: DataFrame) -> DataFrame:
    """Each proposed batch described by its first proposal."""
    first = F.min_by(F.struct("entity_name"), F.col("proposal_id"))
    return proposals.groupBy("batch_id").agg(first.alias("_p")).select("batch_id", "_p.entity_name")


def register_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table with an UPLOADED row added for each unregistered batch,
    written as a new snapshot."""
    audit = _t(spark, tables_dir, "batch_audit")
    registered = register_batches(audit, batches_to_register(_t(spark, tables_dir, "cursor_proposals")), STATE_NOW)
    return _snapshot_and_read(spark, registered, "audit")


def update_batch_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit table after applying every status report, as a new snapshot."""
    updated = update_batch_status(_t(spark, tables_dir, "batch_audit"), _t(spark, tables_dir, "status_updates"))
    return _snapshot_and_read(spark, updated.select(*AUDIT_COLUMNS), "audit")


def batch_readiness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_readiness(_t(spark, tables_dir, "cursor_proposals"), _t(spark, tables_dir, "batch_audit"))


def audit_trail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited batches newest first, numbered from 1 (repeats included)."""
    return audit_trail(_t(spark, tables_dir, "batch_audit"))


def stuck_batch_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose current audit row still waits for Bronze more than 600
    seconds after registration."""
    audit = _t(spark, tables_dir, "batch_audit")
    current = latest_per_key(
        audit,
        ["batch_id"],
        [F.col("updated_at").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("status").desc_nulls_last()],
    )
    waiting = F.col("status").isNull() | F.col("status").isin(UPLOADED, PENDING)
    waited_micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), ntz(STATE_NOW))
    return current.filter(waiting & (waited_micros > WAIT_LIMIT_SECONDS * 1_000_000)).select(
        "batch_id",
        "entity_name",
        "status",
        F.timestamp_diff("SECOND", F.col("created_at"), ntz(STATE_NOW)).cast("bigint").alias("waited_seconds"),
    )


def cursor_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each entity's cursor lags behind 2025-11-01 UTC."""
    marks = _t(spark, tables_dir, "watermarks").withColumn("cursor_utc", cursor_instant("last_watermark"))
    return marks.select(
        "entity_name",
        "cursor_utc",
        seconds_between(F.col("cursor_utc"), ntz(STATE_NOW)).alias("lag_seconds"),
        F.col("cursor_utc").isNotNull().alias("has_cursor"),
    )


def advance_cursors_after_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursors moved to their newest completed proposals, as a new snapshot."""
    advanced = advance_watermarks(
        _t(spark, tables_dir, "watermarks"),
        _t(spark, tables_dir, "cursor_proposals"),
        _t(spark, tables_dir, "batch_audit"),
        STATE_NOW,
    )
    return _snapshot_and_read(spark, advanced, "watermarks")


def cursor_history(watermarks: DataFrame, proposals: DataFrame, audit: DataFrame) -> DataFrame:
    """Replay applicable proposals per entity in (proposed_at, proposal_id)
    order: a proposal moves the cursor when it is later than every earlier
    position (or there is none); ``cursor_after`` is the cursor text after it.

    Proposals are dealt over ranges in that order. Each range is replayed by itself, from
    where the ranges before it left the cursor, so a busy entity is spread over many tasks.
    """
    spark, order = proposals.sparkSession, ["proposed_at", "proposal_id"]
    complete = audit.filter(F.col("status") == "BRONZE_COMPLETE").select("batch_id").distinct()
    applicable = (
        proposals.join(complete, "batch_id", "left_semi")
        .withColumn("_instant", cursor_instant("proposed_watermark"))
        .filter(F.col("_instant").isNotNull())
    )
    start = watermarks.select(
        "entity_name", F.col("last_watermark").alias("_start_text"), cursor_instant("last_watermark").alias("_start")
    )
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample, so all steps must read the same ranges.
    steps = (
        applicable.join(start, "entity_name", "left")
        .repartitionByRange(ranges, "entity_name", *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    within = Window.partitionBy("_range", "entity_name").orderBy(*order)
    reached = _from_earlier_ranges(steps, F.max("_instant"), F.max, "_reached")
    before = F.greatest(F.max("_instant").over(within.rowsBetween(Window.unboundedPreceding, -1)), "_reached", "_start")
    moves = reached.withColumn("moved", before.isNull() | (F.col("_instant") > before)).withColumn(
        "_text", F.when(F.col("moved"), F.col("proposed_watermark")))
    last_text = F.max_by("_text", F.when(F.col("moved"), F.struct(*order)))
    held = _from_earlier_ranges(moves, last_text, lambda text: F.last(text, ignorenulls=True), "_held")
    holder = F.last("_text", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    return held.select("proposal_id", "entity_name", "moved", F.coalesce(holder, "_held", "_start_text").alias("cursor_after"))


def _from_earlier_ranges(steps: DataFrame, of_range: Column, combine: Callable[[str], Column], name: str) -> DataFrame:
    """Add what an entity's earlier ranges come to: ``of_range`` of each, combined. There is one value a range and entity."""
    earlier = Window.partitionBy("_entity").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = steps.groupBy(F.col("_range").alias("_part"), F.col("entity_name").alias("_entity")).agg(of_range.alias("_value"))
    carried = parts.select("_part", "_entity", combine("_value").over(earlier).alias(name))
    same = (F.col("_range") == F.col("_part")) & F.col("entity_name").eqNullSafe(F.col("_entity"))
    return steps.join(carried, same).drop("_part", "_entity")


def cursor_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursor_history(
        _t(spark, tables_dir, "watermarks"),
        _t(spark, tables_dir, "cursor_proposals"),
        _t(spark, tables_dir, "batch_audit"),
    )


def state_table_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared rules on the state tables, one verdict per rule."""
    tables = {name: _t(spark, tables_dir, name) for name in ("batch_audit", "watermarks", "cursor_proposals")}
    return contract_report(spark, tables, STATE_RULES)


def approx_batch_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 95th-percentile completion latency per entity:
    seconds from registration to the BRONZE_COMPLETE update."""
    complete = _t(spark, tables_dir, "batch_audit").filter(F.col("status") == "BRONZE_COMPLETE")
    latency = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / F.lit(1_000_000.0)
    quantiles = approx_quantiles("_latency", [0.5, 0.95])
    return (
        complete.withColumn("_latency", latency.cast("double"))
        .groupBy("entity_name")
        .agg(F.count("*").cast("bigint").alias("batches"), quantiles.alias("_q"))
        .select("entity_name", "batches", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
