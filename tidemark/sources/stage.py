"""The file stage: envelope files under ``<stage>/.../batch_id=<id>/``.

Staged files hold one JSON envelope ``{"data": [record, ...]}`` each. They are
read whole (an envelope cannot be split), so writers bound the records per file.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.sources import hadoop_fs

# The file source needs an age limit: this one reaches back before any file time.
ANY_AGE = "73000d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """List many folders or files in a few tasks for each core.

    Spark otherwise starts a task for each of them, which takes longer than the listing. A file
    stream lists while it runs, so keep this open until it has ended."""
    before = spark.conf.get(LISTING_TASKS, None)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_TASKS)
        else:
            spark.conf.set(LISTING_TASKS, before)


def utc_wallclock(ts: Column) -> Column:
    """timestamp_ntz with the UTC wall-clock time of an instant, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def _relative(path: Column, stage_uri: str) -> Column:
    prefix = stage_uri.rstrip("/") + "/"
    return F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def stage_file_listing(spark: SparkSession, stage: str) -> DataFrame:
    """One row per file under the stage: relative path, size in bytes and
    modification time. File contents are not read."""
    stage_uri = hadoop_fs.qualified(spark, stage)
    with grouped_listing(spark):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage)
    return files.select(
        _relative(F.col("path"), stage_uri).alias("file_path"),
        F.col("length").cast("bigint").alias("size_bytes"),
        utc_wallclock(F.col("modificationTime")).alias("modified_at"),
    )


def _with_file_columns(df: DataFrame, stage_uri: str) -> DataFrame:
    return df.select(
        _relative(F.col("_metadata.file_path"), stage_uri).alias("file_path"),
        F.col("value").alias("content"),
        utc_wallclock(F.col("_metadata.file_modification_time")).alias("modified_at"),
    )


def read_stage_files(spark: SparkSession, stage: str) -> DataFrame:
    """Every staged file as one row: relative file_path, whole content, modified_at."""
    stage_uri = hadoop_fs.qualified(spark, stage)
    with grouped_listing(spark):
        raw = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(stage)
    return _with_file_columns(raw, stage_uri)


def json_envelope_scan(spark: SparkSession, stage: str) -> DataFrame:
    """Every staged file read as one JSON document, with its path: ``doc``
    (a variant, NULL when the file is not valid JSON), ``parsed``,
    ``top_kind`` and ``data`` (the data array, when there is one)."""
    from tidemark.operators.records import scan_envelopes

    return scan_envelopes(read_stage_files(spark, stage))


def new_file_stream(spark: SparkSession, stage: str, max_files: int | None = 100) -> DataFrame:
    """Newly added stage files as a stream of (file_path, content, modified_at).

    The file source remembers seen paths in its checkpoint, so each path is
    emitted once: rewrites of a seen path and removals are ignored. New files
    are taken oldest first, at most ``max_files`` per micro-batch, or all there are if it is
    None. No file is skipped for its age.
    """
    stage_uri = hadoop_fs.qualified(spark, stage)
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    with grouped_listing(spark):
        return _with_file_columns(reader.load(stage), stage_uri)


def stage_batch_write(records: DataFrame, stage: str, records_per_file: int = 1000) -> DataFrame:
    """Write records as uncompressed JSON envelope files under
    ``<stage>/batch_id=<id>/``, at most ``records_per_file`` per file.

    ``records`` has ``batch_id``, ``page``, ``record_index`` and ``record`` (the
    record's JSON text); files follow page and position order. Rewriting a
    batch replaces that batch's files only. Returns one row per written batch
    with its file and record counts.

    A record's position in its batch is its page's offset plus its index, and
    the offsets come from a page-level aggregate, so no task ever holds more
    than one file's records.
    """
    pages = records.groupBy("batch_id", "page").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("batch_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.select("batch_id", "page", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    positioned = records.join(offsets, ["batch_id", "page"]).select(
        "batch_id", "record", (F.col("_offset") + F.col("record_index")).alias("_n")
    )
    files = (
        positioned.withColumn("_chunk", F.floor(F.col("_n") / records_per_file))
        .groupBy("batch_id", "_chunk")
        .agg(F.sort_array(F.collect_list(F.struct("_n", "record"))).alias("_items"))
        .select(
            "batch_id",
            F.concat(
                F.lit('{"data":['),
                F.array_join(F.transform("_items", lambda item: item["record"]), ","),
                F.lit("]}"),
            ).alias("value"),
        )
    )
    (
        files.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 1)
        .option("compression", "none")
        .partitionBy("batch_id")
        .text(stage)
    )
    return pages.groupBy("batch_id").agg(
        F.ceil(F.sum("_size") / F.lit(records_per_file)).cast("bigint").alias("files"),
        F.sum("_size").cast("bigint").alias("records"),
    )
