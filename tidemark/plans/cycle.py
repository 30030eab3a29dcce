"""One scheduled pass of the ticket pipeline, from cursors to contracts.

Order of steps (each a Spark job; the driver only holds entities and counts):

1. read the stored cursor of every entity due for extraction;
2. extract: read all entities from the vendor API at once, each since its own cursor (one
   that fails delivers nothing and keeps its cursor; the others go on);
3. register every non-empty batch UPLOADED with its expected count;
4. stage the batches as JSON envelope files;
5. load Bronze from the newly arrived files (first file wins). Batches with unreadable files
   or untypeable records are held: they go to quarantine, are marked FAILED and load nothing,
   also in later passes, until they are released;
6. load the batches that were released;
7. wait: classify the extracted batches ready, failed or waiting;
8. advance cursors of entities whose batch reached Bronze, never backwards;
9. update Silver, rebuild the days of revenue that changed, and the event dimension;
10. evaluate the contract rules: consumers see the new Gold tables only if all
    pass; any failed rule marks the run failed.

An entity whose batch failed is extracted again from the same cursor by the next pass. An
empty extract stages nothing and keeps the cursor, but the models still run, so a pass that
crashed after moving a cursor is repaired by the next. Running a pass again is safe: batches
are known by entity and run time, and loaded files and positions are skipped.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.functions.timeparse import iso_instant_utc
from tidemark.operators.state import advance_watermarks, batch_readiness, read_watermarks, register_batches
from tidemark.plans.extract import RECORDS_PER_FILE
from tidemark.plans.landed import pseudonymize_payload
from tidemark.plans.publish import publish_if_passed, stored
from tidemark.plans.release import load_released
from tidemark.plans.tickets import gold_dim_events, update_revenue, update_silver
from tidemark.sources.stage import new_file_stream, stage_batch_write
from tidemark.sources.tables import materialize_table, read_snapshot, snapshot, update_table
from tidemark.sources.vendor_api import Vendor, scan_entities
from tidemark.streaming.bronze import BronzeLoader
from tidemark.streaming.gate import Gate

STEP_SCHEMA = "step int, name string, rows bigint, detail string"
OUTCOME_SCHEMA = "entity_name string, since_used string, next_cursor string, error string"


@dataclass
class Warehouse:
    """Locations of one pipeline's layers and state."""

    root: str

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/raw_tickets"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/fact_tickets"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def orch(self, name: str) -> str:
        return f"{self.root}/orch/{name}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/bronze"


class Pass:
    """One pass over a warehouse, which must already have the cursor and the audit table.

    The stage may already hold files that await loading. ``run`` does all steps; each can also
    be called by itself, in this order.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, vendor: Vendor, run_time: dt.datetime):
        self.spark, self.warehouse, self.vendor, self.run_time = spark, warehouse, vendor, run_time
        self.loader = BronzeLoader(spark, warehouse.bronze, warehouse.orch("batch_audit"), clock=lambda: run_time,
                                   gate=Gate(spark, warehouse.quarantine))
        self.steps: list[tuple[int, str, int, str]] = []

    def note(self, name: str, rows: int, detail: str) -> None:
        self.steps.append((len(self.steps) + 1, name, rows, detail))

    def extract(self, entities: DataFrame) -> None:
        """Read what is new since each entity's cursor, and store it as one batch for each entity.
        E-mail addresses are hashed before anything is written."""
        cursors = read_watermarks(entities, read_snapshot(self.spark, self.warehouse.orch("watermarks")))
        readable = F.col("is_backfill") | iso_instant_utc(F.col("last_watermark")).isNotNull()
        due = cursors.select("entity_name", "last_watermark", "is_backfill", readable.alias("readable")).collect()
        self.note("read_cursors", len(due), f"{sum(row.is_backfill for row in due)} entities need a backfill")

        records, outcomes = scan_entities(self.spark, self.vendor, [(row.entity_name, row.last_watermark) for row in due if row.readable])
        outcomes += [(row.entity_name, None, None, f"unreadable cursor: {row.last_watermark}") for row in due if not row.readable]
        batch_id = F.concat(F.lit(f"b{self.run_time:%Y%m%d%H%M%S}-"), F.substring(F.sha2("entity_name", 256), 1, 12))
        records = materialize_table(pseudonymize_payload(records, "record").withColumn("batch_id", batch_id),
                                    self.warehouse.root, "extracted", "records")
        pages = records.groupBy("entity_name").agg(F.min("error").alias("_error"), F.count("record").alias("records"))
        outcomes = self.spark.createDataFrame(outcomes, OUTCOME_SCHEMA).join(pages, "entity_name", "left")
        self.outcomes = materialize_table(outcomes.select(
            "entity_name", batch_id.alias("batch_id"), "since_used", "next_cursor", F.coalesce("error", "_error").alias("error"),
            F.coalesce("records", F.lit(0)).alias("records")), self.warehouse.root, "orch", "extract_outcomes")
        self.batches = self.outcomes.filter(F.col("error").isNull() & (F.col("records") > 0))
        self.records = records.join(self.batches.select("entity_name"), "entity_name", "left_semi")
        failed = self.outcomes.filter(F.col("error").isNotNull()).count()
        self.note("extract", self.records.count(), f"{failed} of {len(due)} entities failed")

    def stage(self) -> None:
        """Register the batches, then write their files, so that a fast load finds them registered."""
        new = self.batches.withColumn("record_count_expected", F.col("records"))
        update_table(self.spark, self.warehouse.orch("batch_audit"), lambda audit: register_batches(audit, new, self.run_time))
        self.note("register", self.batches.count(), "batches registered UPLOADED")
        report = stage_batch_write(self.records, self.warehouse.stage, RECORDS_PER_FILE)
        self.note("stage", report.agg(F.sum("files")).first()[0] or 0, "envelope files written")

    def load(self, released: DataFrame | None = None) -> None:
        """Load the new files of the stage, all in one group so that batches are judged as a whole,
        and then the held batches that were ``released``."""
        before = self.loader.size()
        self.loader.drain(new_file_stream(self.spark, self.warehouse.stage, max_files=None), self.warehouse.checkpoint)
        self.note("load_bronze", self.loader.size() - before, f"{self.loader.gate.held().count()} batches are held")
        self.note("release", 0 if released is None else load_released(self.loader, released), "rows of released batches")

    def advance(self) -> None:
        """Move the cursors of entities whose batch is complete."""
        audit = read_snapshot(self.spark, self.warehouse.orch("batch_audit"))
        self.readiness = materialize_table(batch_readiness(self.batches, audit), self.warehouse.root, "orch", "readiness")
        self.note("wait", self.readiness.filter(F.col("state") == "ready").count(), "extracted batches ready")
        proposals = self.batches.select(
            F.lit(0).alias("proposal_id"), "entity_name", F.col("next_cursor").alias("proposed_watermark"), "batch_id",
            ntz(self.run_time).alias("proposed_at"))
        moved = update_table(self.spark, self.warehouse.orch("watermarks"),
                             lambda marks: advance_watermarks(marks.drop("advanced"), proposals, audit, self.run_time))
        self.note("advance_cursors", moved.filter("advanced").count(), "cursors advanced")

    def build(self) -> None:
        """Bring Silver and Gold up to date and publish them if they pass the contract."""
        warehouse = self.warehouse
        before, revenue_before = (snapshot(self.spark, table) for table in (warehouse.silver, warehouse.gold("fact_revenue")))
        after = update_silver(self.loader.bronze(), warehouse.silver)
        # A revenue table names the Silver it belongs to, in case a pass ended between the two.
        matching = before if before and revenue_before and revenue_before.tag == str(before.version) else None
        silver = after.read(self.spark)
        built = {"dim_events": stored(gold_dim_events(silver, self.run_time), warehouse.gold("dim_events")),
                 "fact_revenue": update_revenue(self.spark, matching, after, warehouse.gold("fact_revenue"))}
        events, revenue = (state.read(self.spark).count() for state in built.values())
        self.note("models", silver.count(), f"{events} events, {revenue} revenue rows")
        passed = publish_if_passed(self.spark, warehouse.root, silver, built)
        failed = read_snapshot(self.spark, warehouse.gold("contract_report")).filter(~F.col("passed")).count()
        self.note("contracts", failed, "run passed" if passed else "run failed")

    def run(self, entities: DataFrame, released: DataFrame | None = None) -> DataFrame:
        """Do all steps for ``entities`` (``entity_name``): one row for each with a row count and a note."""
        self.extract(entities)
        self.stage()
        self.load(released)
        self.advance()
        self.build()
        return self.spark.createDataFrame(self.steps, STEP_SCHEMA)
