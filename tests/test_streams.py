"""Bronze loading and the maintained tables, on small stages the tests write.
Every record below is made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans.tickets import gold_fact_revenue, silver_fact_tickets
from tidemark.session import scratch_dir
from tidemark.sources.stage import read_stage_files, stage_file_listing, stage_batch_write

T0 = dt.datetime(2026, 1, 1)
AUDIT = ("batch_id string, source_name string, entity_name string, stage_path string, run_id string, status string, "
         "record_count_expected bigint, record_count_loaded bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
         "error_message string")


class Clock:
    def __init__(self):
        self.now = T0

    def __call__(self):
        self.now += dt.timedelta(seconds=1)
        return self.now


def rec(tid, status="confirmed", price=10.0):
    return {"ticket_id": tid, "event_id": "EV-1", "event_name": "N", "venue": "V", "category": "VIP", "price": price,
            "currency": "USD", "status": status, "purchase_timestamp": "2026-01-01T10:00:00Z",
            "attendee_email_hash": "0000000000000000"}


def put(stage, path, text, minute):
    target = os.path.join(stage, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8") as handle:
        handle.write(text)
    stamp = (T0 + dt.timedelta(minutes=minute)).replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(target, (stamp, stamp))


def test_stage_round_trip_keeps_every_record(spark):
    root = scratch_dir(spark, "test-stage")
    rows = [("b1", 1 + i // 3, i % 3, json.dumps(rec(f"K{i}"))) for i in range(7)]
    records = spark.createDataFrame(rows, "batch_id string, page int, record_index int, record string")
    report = stage_batch_write(records, f"{root}/stage", records_per_file=3).collect()
    assert [(r.batch_id, r.files, r.records) for r in report] == [("b1", 3, 7)]
    listing = stage_file_listing(spark, f"{root}/stage").collect()
    assert len(listing) == 3 and all(r.file_path.startswith("batch_id=b1/") for r in listing)
    files = read_stage_files(spark, f"{root}/stage")
    ids = files.select(F.explode(F.from_json("content", "struct<data:array<struct<ticket_id:string>>>").data).alias("r"))
    assert sorted(r.r.ticket_id for r in ids.collect()) == sorted(f"K{i}" for i in range(7))


def test_envelope_scan_over_a_stage(spark):
    from tidemark.sources.stage import json_envelope_scan

    root = scratch_dir(spark, "test-scan")
    stage = f"{root}/stage"
    put(stage, "t/batch_id=b1/a.json", json.dumps({"data": [rec("K1"), rec("K2")]}), 1)
    put(stage, "t/batch_id=b1/b.json", '{"data":[{"ticket_id":"K3"', 2)  # deliberately truncated JSON
    put(stage, "t/adhoc/c.json", json.dumps([rec("K4")]), 3)
    rows = {r.file_path: (r.parsed, r.top_kind, None if r.data is None else len(r.data))
            for r in json_envelope_scan(spark, stage).select("file_path", "parsed", "top_kind", "data").collect()}
    assert rows == {
        "t/batch_id=b1/a.json": (True, "object", 2),
        "t/batch_id=b1/b.json": (False, None, None),
        "t/adhoc/c.json": (True, "array", None),
    }
