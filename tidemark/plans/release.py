"""Loading quarantined batches once they are released."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.records import cast_failures, scan_envelopes
from tidemark.plans.staged import staged_records
from tidemark.session import scratch_dir
from tidemark.sources.tables import materialize_table, read_table, write_snapshot
from tidemark.streaming.bronze import BronzeLoader, bronze_from_records, import_records
from tidemark.streaming.gate import Gate

LOAD_TIME = dt.datetime(2025, 11, 1)


def load_released(loader: BronzeLoader, batches: DataFrame | None = None) -> int:
    """Load the quarantined files of held ``batches``, or of all; returns the number of rows appended.

    The files go to the loader directly, since its stream has already seen them. Records that
    cannot be typed claim no ticket and stay in quarantine, and so do files that cannot be read
    or have no data array. A release that was cut short can be done again.
    """
    gate, spark = loader.gate, loader.spark
    released = gate.held().select("batch_id")
    if batches is not None:
        released = released.join(batches, "batch_id", "left_semi")
    released = spark.createDataFrame(released.collect(), "batch_id string")  # one row for each held batch
    files = gate.files().filter(F.col("record_pos").isNull()).join(released, "batch_id", "left_semi")
    untyped = cast_failures(staged_records(files), keep=("file_path", "record_pos")).groupBy("file_path", "record_pos").agg(
        F.array_join(F.array_sort(F.collect_set("field")), ", ").alias("reason"))
    records = staged_records(files).select("file_path", "record_pos", F.to_json("record").alias("content"))
    stays = untyped.join(records, ["file_path", "record_pos"]).join(files.select("file_path", "batch_id", "modified_at"), "file_path")
    unread = scan_envelopes(files).filter(F.col("data").isNull()).withColumn(
        "reason", F.when(F.col("parsed"), "no data array").otherwise("JSON parse error"))
    leftovers = gate.files().limit(0).unionByName(stays).unionByName(unread.select(*gate.files().columns))
    leftovers = spark.read.parquet(write_snapshot(leftovers, f"{gate.quarantine}_left"))
    before = loader.size()
    loader.append(files, left_out=leftovers.filter(F.col("record_pos").isNotNull()), judged=True)
    gate.release(released, leftovers)
    loader.settle()
    return loader.size() - before


def load_released_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that Bronze gains when all quarantined batches are released, after the passing
    ones were loaded."""
    root, files = scratch_dir(spark, "release"), read_table(spark, tables_dir, "landing_files")
    bronze, audit = f"{root}/bronze/raw_tickets", f"{root}/orch/batch_audit"
    landed = materialize_table(bronze_from_records(read_table(spark, tables_dir, "raw_tickets")), root, "landed", "raw_tickets")
    import_records(landed, bronze)
    write_snapshot(read_table(spark, tables_dir, "batch_audit"), audit)
    newest = landed.agg(F.max("loaded_at")).first()[0] or LOAD_TIME
    times = iter([newest + dt.timedelta(hours=1), newest + dt.timedelta(hours=2)])
    loader = BronzeLoader(spark, bronze, audit, clock=lambda: next(times), gate=Gate(spark, f"{root}/quarantine"))
    loader.load(files)
    load_released(loader)
    return loader.bronze().filter(F.col("loaded_at") == ntz(newest + dt.timedelta(hours=2))).select(
        "batch_id", "source_file", "record_pos", F.col("record_key").alias("ticket_id"))
