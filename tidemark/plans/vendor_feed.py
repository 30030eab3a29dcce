"""The generic vendor feed (id, amount, created_at text, loaded_at), typed
late: deduplication, business keys, time parsing and revenue size buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.casts import plain_decimal
from tidemark.functions.timeparse import multi_format_utc
from tidemark.operators.dedup import first_per_key, latest_per_key, sequence_numbers
from tidemark.operators.records import business_key
from tidemark.session import scratch_dir
from tidemark.sources.tables import read_table, write_snapshot

# Right-closed revenue size bins: (0,50] small, (50,200] medium,
# (200,1000] large, above 1000 enterprise.
REVENUE_EDGES = (0, 50, 200, 1000)
REVENUE_LABELS = ("small", "medium", "large", "enterprise")

VENDOR_COLUMNS = ["id", "amount", "created_at", "loaded_at"]


def bucket_label(amount: Column, edges=(0, 50, 200, 1000), labels=("small", "medium", "large", "enterprise")) -> Column:
    """Label of an amount in right-closed bins (edges[i], edges[i+1]], the last
    bin open-ended; at or below the first edge, and NULL, get NULL.
    (Spark's Bucketizer is left-closed, hence the explicit chain.)"""
    label = F.when(amount <= edges[0], F.lit(None).cast("string"))
    for upper, name in zip(edges[1:], labels):
        label = label.when(amount <= upper, name)
    return label.when(amount > edges[-1], labels[-1])


def bucketize(df: DataFrame, col: str, out: str = "bucket", edges=(0, 50, 200, 1000),
              labels=("small", "medium", "large", "enterprise")) -> DataFrame:
    """Add the right-closed bin label of ``col``."""
    return df.withColumn(out, bucket_label(F.col(col), edges, labels))


def parse_timestamps(df: DataFrame, col: str, out: str = "created_utc", flag: str = "bad_value") -> DataFrame:
    """Add the UTC time of ``col`` parsed by the first fitting format (see
    ``multi_format_utc``) and a flag for present values that fit none."""
    parsed = multi_format_utc(F.col(col))
    return df.withColumn(out, parsed).withColumn(flag, F.col(col).isNotNull() & F.col(out).isNull())


def _vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vendor_records")


def earliest_delivery(df: DataFrame) -> DataFrame:
    """First delivered row per id: earliest load, then amount, then created_at."""
    return first_per_key(
        df,
        ["id"],
        [F.col("loaded_at").asc_nulls_first(), F.col("amount").asc_nulls_first(), F.col("created_at").asc_nulls_first()],
    )


def vendor_latest_per_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recently loaded row per id (ties: amount, then created_at, descending)."""
    return latest_per_key(
        _vendor(spark, tables_dir),
        ["id"],
        [F.col("loaded_at").desc_nulls_last(), F.col("amount").desc_nulls_last(), F.col("created_at").desc_nulls_last()],
    ).select(*VENDOR_COLUMNS)


def first_per_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return earliest_delivery(_vendor(spark, tables_dir)).select(*VENDOR_COLUMNS)


def vendor_business_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'VR-yyyyMMdd-NNNNNN' keys numbering each load day's rows in order."""
    rows = _vendor(spark, tables_dir).withColumn("_day", F.to_date("loaded_at"))
    numbered = sequence_numbers(rows, ["_day"], ["loaded_at", "id", "amount", "created_at"], "_seq")
    return business_key(numbered, "VR", "loaded_at", "_seq").select("business_key", *VENDOR_COLUMNS)


def parse_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created_at text parsed into UTC by the first fitting format; flags misfits."""
    parsed = parse_timestamps(_vendor(spark, tables_dir), "created_at")
    return parsed.select("id", "loaded_at", "created_at", "created_utc", "bad_value")


def bucketize_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts read as plain decimals and labelled with a revenue size bin."""
    rows = _vendor(spark, tables_dir).withColumn("amount_value", plain_decimal(F.col("amount"), "decimal(18,2)"))
    return bucketize(rows, "amount_value").select("id", "loaded_at", "amount", "amount_value", "bucket")


def vendor_feed_transform(rows: DataFrame) -> DataFrame:
    """First row per id, amount as double, created_at in UTC, size bucket."""
    first = earliest_delivery(rows)
    amount = plain_decimal(F.col("amount"), "double")
    return first.select(
        "id",
        amount.alias("amount"),
        multi_format_utc(F.col("created_at")).alias("created_at"),
        bucket_label(amount).alias("revenue_bucket"),
    )


def vendor_feed_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor load, replacing its target table in full (a new snapshot)."""
    path = write_snapshot(vendor_feed_transform(_vendor(spark, tables_dir)), scratch_dir(spark, "vendor") + "/table")
    return spark.read.parquet(path)
