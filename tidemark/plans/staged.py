"""Jobs over staged envelope files (path and content): parsing, flattening,
lineage, typing, cast quarantine, reconciliation and the pre-load gate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lineage import batch_id_from_path
from tidemark.functions.literals import ntz
from tidemark.functions.json_fields import json_kind
from tidemark.operators.records import (
    attach_lineage,
    cast_failures,
    flatten_records,
    record_ticket_id,
    scan_envelopes,
    type_ticket_text,
)
from tidemark.operators.state import FAILED, READY
from tidemark.plans.landed import pseudonymize_payload
from tidemark.session import scratch_dir
from tidemark.sources.tables import materialize_table, read_table, write_snapshot

LINEAGE_LOAD_TIME = dt.datetime(2025, 11, 1)


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def json_envelope_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: whether it parses as one JSON value, its kind, and the
    length of its data array."""
    scanned = scan_envelopes(_landing(spark, tables_dir))
    return scanned.select("file_path", "parsed", "top_kind", F.size("data").cast("int").alias("data_elements")).withColumn(
        "data_elements", F.when(F.col("data_elements") >= 0, F.col("data_elements"))
    )


def staged_records(files: DataFrame) -> DataFrame:
    """One row per element of each readable envelope's data array."""
    return flatten_records(scan_envelopes(files), keep=("file_path",))


def flatten_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged envelope's data array exploded: one row per element."""
    records = staged_records(_landing(spark, tables_dir))
    return records.select(
        "file_path",
        F.col("record_pos").cast("int"),
        record_ticket_id(F.col("record")).alias("ticket_id"),
        json_kind(F.col("record")).alias("element_kind"),
    )


def attach_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage of each staged file: source file, batch id from the path, load time."""
    files = _landing(spark, tables_dir).select("file_path")
    return attach_lineage(files, "file_path", ntz(LINEAGE_LOAD_TIME)).select("source_file", "batch_id", "loaded_at")


def typed_staged_records(files: DataFrame, strict_casts: bool = False) -> DataFrame:
    """Staged records typed as Silver types them; uncastable values become NULL
    unless ``strict_casts``."""
    records = staged_records(files).select("file_path", F.col("record_pos").cast("int"), F.to_json("record").alias("_text"))
    return type_ticket_text(records, "_text", strict_casts=strict_casts)


def typed_records_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record typed without failing on uncastable values."""
    return typed_staged_records(_landing(spark, tables_dir))


def numbers_as_written(failures: DataFrame, files: DataFrame) -> DataFrame:
    """``failures`` with numeric raw values as their file writes them, such as 1e12 or 7.50,
    which parsing does not keep. Only files with such a failure are looked through."""
    number = r"-?[0-9][-+.0-9eE]*"
    joined = failures.join(files.select("file_path", "content"), "file_path")
    literals = F.when(F.col("field") == "price", F.regexp_extract_all("content", F.lit(rf'"price"\s*:\s*({number})'), F.lit(1))).otherwise(
        F.regexp_extract_all("content", F.lit(rf'"purchase_timestamp"\s*:\s*({number})'), F.lit(1)))
    same = F.get(F.filter(literals, lambda text: text.try_cast("double") == F.col("raw_value").try_cast("double")), F.lit(0))
    value = F.when(F.col("raw_value").rlike(rf"^{number}\z"), F.coalesce(same, F.col("raw_value"))).otherwise(F.col("raw_value"))
    return joined.withColumn("raw_value", value).select(*failures.columns)


def quarantine_cast_failures(files: DataFrame, quarantine_table: str) -> tuple[DataFrame, DataFrame]:
    """Split staged records for a strict load.

    Records with a price or purchase time that cannot be typed are written,
    one row per failing field with the record's lineage and payload, to a new
    snapshot of ``quarantine_table``. Returns (the quarantined rows as
    written, the remaining records typed strictly).
    """
    records = staged_records(files).withColumn("record_pos", F.col("record_pos").cast("int"))
    failures = cast_failures(records)
    lineage = pseudonymize_payload(records.select(
        "file_path", "record_pos", batch_id_from_path(F.col("file_path")).alias("batch_id"),
        F.to_json("record").alias("ticket_data")))
    quarantined = numbers_as_written(failures, files).join(lineage, ["file_path", "record_pos"])
    written = files.sparkSession.read.parquet(write_snapshot(quarantined, quarantine_table))
    clean = records.join(failures.select("file_path", "record_pos").distinct(), ["file_path", "record_pos"], "left_anti")
    typed = type_ticket_text(clean.select("file_path", "record_pos", F.to_json("record").alias("_text")), "_text")
    return written, typed


def cast_failure_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged records whose price or purchase time cannot be typed, per field,
    as written to the quarantine table; the rest type strictly."""
    table = scratch_dir(spark, "quarantine") + "/cast_failures"
    written, typed = quarantine_cast_failures(_landing(spark, tables_dir), table)
    typed.write.format("noop").mode("overwrite").save()
    return written.select("file_path", "record_pos", "field", "ticket_id", "raw_value")


def file_summary(files: DataFrame) -> DataFrame:
    """Per staged file: batch id, readability, data-array presence and size."""
    scanned = scan_envelopes(files)
    return scanned.select(
        "file_path",
        batch_id_from_path(F.col("file_path")).alias("batch_id"),
        "parsed",
        F.col("data").isNotNull().alias("has_data"),
        F.coalesce(F.size("data"), F.lit(0)).alias("elements"),
    ).withColumn("elements", F.when(F.col("elements") > 0, F.col("elements")).otherwise(F.lit(0)))


def batch_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches against their registrations: files, unreadable files,
    records delivered, expected counts and the shortfall."""
    per_file = file_summary(_landing(spark, tables_dir))
    staged = per_file.groupBy("batch_id").agg(
        F.count("*").cast("bigint").alias("files"),
        F.count_if(~F.col("parsed")).cast("bigint").alias("unreadable_files"),
        F.sum("elements").cast("bigint").alias("delivered"),
    )
    audit = read_table(spark, tables_dir, "batch_audit").groupBy("batch_id").agg(
        F.max("record_count_expected").alias("expected"), F.lit(True).alias("registered")
    )
    joined = staged.join(audit, "batch_id", "left")
    return joined.select(
        "batch_id",
        "files",
        "unreadable_files",
        "delivered",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.col("expected").cast("bigint"),
        (F.col("expected") - F.col("delivered")).cast("bigint").alias("shortfall"),
    )


def landing_quality_gate(files: DataFrame) -> DataFrame:
    """Per staged batch: files, bad files (unreadable or without a data array),
    records in good files, cast failures and the verdict pass or quarantine."""
    per_file = file_summary(files).withColumn("bad", ~F.col("parsed") | ~F.col("has_data"))
    failures = (
        cast_failures(staged_records(files), keep=("file_path", "record_pos"))
        .groupBy("file_path")
        .agg(F.count("*").alias("cast_failures"))
    )
    batches = (
        per_file.join(failures, "file_path", "left")
        .groupBy("batch_id")
        .agg(
            F.count("*").cast("bigint").alias("files"),
            F.count_if("bad").cast("bigint").alias("bad_files"),
            F.sum(F.when(~F.col("bad"), F.col("elements")).otherwise(F.lit(0))).cast("bigint").alias("records"),
            F.sum(F.coalesce("cast_failures", F.lit(0))).cast("bigint").alias("cast_failures"),
        )
    )
    verdict = F.when((F.col("bad_files") == 0) & (F.col("cast_failures") == 0), "pass").otherwise("quarantine")
    return batches.withColumn("verdict", verdict)


def quarantined_batches(verdicts: DataFrame) -> DataFrame:
    """``batch_id`` and ``error_message`` of each batch that did not pass."""
    return verdicts.filter(F.col("verdict") == "quarantine").select(
        "batch_id",
        F.concat(
            F.lit("quarantined: "), F.col("bad_files").cast("string"), F.lit(" bad files, "),
            F.col("cast_failures").cast("string"), F.lit(" cast failures"),
        ).alias("error_message"),
    )


def apply_quality_gate(files: DataFrame, root: str) -> DataFrame:
    """Judge staged batches and act on it, in tables under ``root``.

    Quarantined batches' files go to ``quarantine/files`` with the reason, and are FAILED
    in ``orch/batch_status``. Records of passing batches are typed strictly and written to
    ``loaded/tickets``. Returns the verdicts.
    """
    verdicts = materialize_table(landing_quality_gate(files), root, "orch", "verdicts")
    held = quarantined_batches(verdicts)
    write_snapshot(pseudonymize_payload(files, "content").withColumn("batch_id", batch_id_from_path(F.col("file_path"))).join(
        held, "batch_id"), f"{root}/quarantine/files")
    status = verdicts.select("batch_id").join(held, "batch_id", "left").withColumn(
        "status", F.when(F.col("error_message").isNotNull(), FAILED).otherwise(READY))
    write_snapshot(status, f"{root}/orch/batch_status")
    passing = files.withColumn("batch_id", batch_id_from_path(F.col("file_path"))).join(
        verdicts.filter(F.col("verdict") == "pass").select("batch_id"), "batch_id", "left_semi")
    write_snapshot(typed_staged_records(passing, strict_casts=True), f"{root}/loaded/tickets")
    return verdicts


def landing_quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on each staged batch; quarantined ones are set aside and the others loaded."""
    return apply_quality_gate(_landing(spark, tables_dir), scratch_dir(spark, "gate"))
