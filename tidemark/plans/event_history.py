"""History of what events are called and where they take place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.plans.tickets import silver_fact_tickets
from tidemark.session import scratch_dir
from tidemark.sources.tables import materialize_table, read_table


def _runs(rows: DataFrame, within: list[str], order: list[str], tickets) -> DataFrame:
    """Join neighbouring rows of equal ``attributes`` into one row each."""
    sequence = Window.partitionBy(*within).orderBy(*order)
    before = F.lag("attributes").over(sequence)
    numbered = rows.withColumn("_starts", (before.isNull() | (before != F.col("attributes"))).cast("bigint"))
    numbered = numbered.withColumn("_run", F.sum("_starts").over(sequence.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("purchase_timestamp", "ticket_id"))
    return numbered.groupBy(*within, "_run").agg(
        F.first("attributes").alias("attributes"), first.alias("_first"), tickets.alias("tickets")
    ).select(*within, "attributes", "_first.*", "tickets")


def event_attribute_history(silver: DataFrame) -> DataFrame:
    """Periods in which an event kept its name and venue, numbered, with their tickets.

    An event's tickets are ordered by purchase time, then ticket id. Names and venues are
    compared exactly, and NULL equals NULL. Tickets without an event or a time are left out.

    Ranges of that order are reduced to runs side by side, so that a popular event is spread
    over many tasks; only the runs of each range meet in one.
    """
    # Text instead of a struct of both, as a comparison of structs must not yield NULL.
    attributes = F.to_json(F.struct(F.col("event_name").alias("name"), F.col("venue").alias("venue")))
    tickets = silver.filter(F.col("event_id").isNotNull() & F.col("purchase_timestamp").isNotNull()).select(
        "event_id", "purchase_timestamp", "ticket_id", attributes.alias("attributes"))
    ranges = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["purchase_timestamp", "ticket_id"]
    ranged = tickets.repartitionByRange(ranges, "event_id", *order).withColumn("_range", F.spark_partition_id())
    versions = _runs(_runs(ranged, ["_range", "event_id"], order, F.count("*")), ["event_id"], order, F.sum("tickets"))
    sequence = Window.partitionBy("event_id").orderBy(*order)
    following = F.lead("purchase_timestamp").over(sequence)
    named = F.from_json("attributes", "name string, venue string")
    return versions.select(
        "event_id", F.row_number().over(sequence).cast("bigint").alias("version"), named["name"].alias("event_name"),
        named["venue"].alias("venue"), F.col("purchase_timestamp").alias("valid_from"), following.alias("valid_to"),
        F.lead("ticket_id").over(sequence).isNull().alias("is_current"), "tickets")


def event_attribute_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and venues of every event over time; each event has one current row."""
    silver = silver_fact_tickets(read_table(spark, tables_dir, "raw_tickets"))
    return event_attribute_history(materialize_table(silver, scratch_dir(spark, "warehouse"), "silver", "fact_tickets"))
