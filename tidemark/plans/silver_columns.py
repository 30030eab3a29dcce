"""Adding payload fields to Silver when a vendor starts to deliver them.

The new columns are filled for the tickets already there from the landed records in
Bronze. From then on every Silver update fills them too. Older snapshots keep the columns
that they were written with, and Gold reads only the usual ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_fields import json_text_fields
from tidemark.functions.literals import ntz
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.merge import high_water_mark
from tidemark.plans.tickets import newest_first, update_silver
from tidemark.session import scratch_dir
from tidemark.sources.tables import Snapshot, TableMoved, key_part, read_table, replace_parts, snapshot

LOAD = ["ticket_id", "batch_id", "loaded_at"]  # what Silver keeps of the record a ticket came from


def fill_from_bronze(silver: DataFrame, bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``silver`` with payload ``fields`` as text, each from the record that its ticket came from.

    A field that this record lacks, or has as JSON null, is null, whatever older versions
    of the ticket had.
    """
    mark = high_water_mark(silver, "loaded_at")
    if mark is not None:
        bronze = bronze.filter((F.col("loaded_at") <= ntz(mark)) | F.col("loaded_at").isNull())
    records = bronze.select(json_text_fields("ticket_data", ["ticket_id", *fields]).alias("payload"), "batch_id",
                            "loaded_at", "source_file", "record_pos")
    keyed = records.select("payload.*", "batch_id", "loaded_at", "source_file", "record_pos").filter("ticket_id IS NOT NULL")
    origin = latest_per_key(keyed, LOAD, newest_first()).alias("origin")
    same_load = [F.col(f"silver.{name}").eqNullSafe(F.col(f"origin.{name}")) for name in LOAD]
    return silver.alias("silver").join(origin, same_load, "left").select("silver.*", *(f"origin.{name}" for name in fields))


def add_payload_columns(bronze: DataFrame, table: str, fields: Sequence[str]) -> Snapshot:
    """Give the Silver table ``table`` the payload ``fields`` as text columns, filled for all its tickets.

    Fields that are columns already stay as they are, so a repeated call changes nothing. If
    another writer commits in the meantime, it starts again from what that writer left.
    """
    spark = bronze.sparkSession
    while True:
        base = snapshot(spark, table)
        if base is None:
            raise ValueError(f"{table} has no snapshot to add columns to")
        silver = base.read(spark)
        new = [name for name in fields if name not in silver.columns]
        if not new:
            return base
        try:
            filled = fill_from_bronze(silver, bronze, new).withColumn("_part", key_part("ticket_id"))
            return replace_parts(filled, "_part", table, None, base)
        except TableMoved:
            continue


def add_silver_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the loads up to 2025-10-01 gets the seat and promotion code of every ticket;
    then one incremental update brings in all later loads."""
    bronze, table = read_table(spark, tables_dir, "raw_tickets"), scratch_dir(spark, "silver") + "/fact_tickets"
    update_silver(bronze.filter(F.col("loaded_at") <= ntz("2025-10-01 00:00:00")), table)
    add_payload_columns(bronze, table, ["seat", "promo_code"])
    return update_silver(bronze, table).read(spark)
