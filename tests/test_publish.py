"""Gated publishing on small builds. All tickets below are made up for the tests."""

import datetime as dt
import json

from tidemark.plans.publish import build_gold, publish_if_passed, read_published
from tidemark.session import scratch_dir


def build(spark, root, price, currency):
    record = {"ticket_id": "T-1", "event_id": "EV-9", "event_name": "Recital", "venue": "Barn", "category": "VIP", "price": price,
              "currency": currency, "status": "confirmed", "purchase_timestamp": "2026-05-02T10:00:00Z"}
    rows = [("b1", json.dumps(record), "f1", dt.datetime(2026, 5, 2, 11), 0)]
    return build_gold(spark.createDataFrame(
        rows, "batch_id string, ticket_data string, source_file string, loaded_at timestamp_ntz, record_pos int"), root)


def test_consumers_keep_the_last_build_that_passed(spark):
    root = scratch_dir(spark, "publish")
    seen = []
    for price, currency in [(8, "USD"), (9, "dollars"), (7, "USD")]:
        passed = publish_if_passed(spark, root, *build(spark, root, price, currency))
        seen.append((passed, int(read_published(spark, root, "fact_revenue").first().total_revenue)))
        assert read_published(spark, root, "dim_events").count() == 1
    assert seen == [(True, 8), (False, 8), (True, 7)]
