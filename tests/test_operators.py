"""Operators on small hand-built rows, including the awkward ones. All ids,
hashes and payloads below are made up for the tests."""

import datetime as dt
import decimal
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions.casts import plain_decimal
from tidemark.functions.hashing import pseudonym
from tidemark.functions.json_fields import json_kind, parse_document
from tidemark.operators.aggregates import batch_row_counts
from tidemark.operators.dedup import latest_per_key, sequence_numbers, surrogate_keys
from tidemark.operators.merge import high_water_filter, merge_insert_new, merge_upsert
from tidemark.operators.pagination import paginate
from tidemark.plans.orchestration import cursor_history
from tidemark.operators.quality import Rule, check_unique, contract_report, mark_run, require_passed_run
from tidemark.operators.state import advance_watermarks, batch_readiness, register_batches, update_batch_status
from tidemark.plans.tickets import gold_dim_events, gold_fact_revenue, silver_fact_tickets
from tidemark.plans.vendor_feed import bucket_label
from tidemark.plans.landed import pseudonymize_payload
from tidemark.plans.staged import quarantine_cast_failures

T0 = dt.datetime(2026, 3, 11, 14, 0)
D = decimal.Decimal

BRONZE = "batch_id string, ticket_data string, source_file string, loaded_at timestamp_ntz, record_pos int"


def ticket(tid, price=27.75, status="confirmed", ts="2026-03-11T13:00:00+00:00", **extra):
    record = {"ticket_id": tid, "event_id": "EV-1", "event_name": "Night", "venue": "Hall", "category": "VIP",
              "price": price, "currency": "USD", "status": status, "purchase_timestamp": ts,
              "attendee_email_hash": "0123456789abcdef"}
    record.update(extra)
    return json.dumps(record)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE)


def test_latest_version_wins(spark):
    rows = [
        ("b2", ticket("T-8", 31.25), "f2", T0 + dt.timedelta(hours=9), 3),
        ("b1", ticket("T-8", 19.00), "f1", T0, 7),
    ]
    silver = silver_fact_tickets(bronze(spark, rows)).collect()
    assert [(r.ticket_id, r.price, r.batch_id) for r in silver] == [("T-8", D("31.25"), "b2")]


def test_duplicate_in_one_file_keeps_later_position(spark):
    rows = [("b1", ticket("T-1", 10), "f1", T0, 0), ("b1", ticket("T-1", 20), "f1", T0, 1)]
    assert silver_fact_tickets(bronze(spark, rows)).first().price == D("20.00")


def test_missing_and_null_keys_never_reach_silver(spark):
    no_key = json.dumps({"event_id": "EV-1", "price": 1})
    null_key = json.dumps({"ticket_id": None, "price": 1})
    rows = [("b1", no_key, "f1", T0, 0), ("b1", null_key, "f1", T0, 1), ("b1", ticket("T-2"), "f1", T0, 2)]
    assert [r.ticket_id for r in silver_fact_tickets(bronze(spark, rows)).collect()] == ["T-2"]


def test_uncastable_price_fails_the_strict_build(spark):
    rows = [("b1", ticket("T-1", "abc"), "f1", T0, 0)]
    with pytest.raises(Exception, match="cannot cast price"):
        silver_fact_tickets(bronze(spark, rows)).collect()


def test_price_needing_nine_integer_digits_fails(spark):
    rows = [("b1", ticket("T-1", 123456789.5), "f1", T0, 0)]
    with pytest.raises(Exception):
        silver_fact_tickets(bronze(spark, rows)).collect()


def test_revenue_row_and_null_price(spark):
    rows = [("b1", ticket(f"T-{i}", 62.40), "f1", T0, i) for i in range(5)]
    rows += [("b1", ticket("N-1", 10.00, category="Std"), "f1", T0, 20), ("b1", ticket("N-2", None, category="Std"), "f1", T0, 21)]
    rows = [(b, t.replace('"category": "Std"', '"category": "Standard"'), f, l, p) for b, t, f, l, p in rows]
    revenue = {r.category: r for r in gold_fact_revenue(silver_fact_tickets(bronze(spark, rows))).collect()}
    vip = revenue["VIP"]
    assert (vip.total_tickets, vip.total_revenue, vip.avg_ticket_price) == (5, D("312.00"), D("62.40"))
    std = revenue["Standard"]
    assert (std.total_tickets, std.total_revenue, std.avg_ticket_price) == (2, D("10.00"), D("10.00"))


def test_only_pending_and_confirmed_count_as_revenue(spark):
    statuses = ["pending", "cancelled", "refunded", None, "Confirmed"]
    rows = [("b1", ticket(f"T-{i}", status=s), "f1", T0, i) for i, s in enumerate(statuses)]
    revenue = gold_fact_revenue(silver_fact_tickets(bronze(spark, rows))).first()
    assert revenue.total_tickets == 2


def test_renamed_event_gives_two_dimension_rows(spark):
    rows = [("b1", ticket("T-1", event_name="Night"), "f1", T0, 0), ("b1", ticket("T-2", event_name="Night II"), "f1", T0, 1)]
    dim = gold_dim_events(silver_fact_tickets(bronze(spark, rows)))
    assert sorted((r.event_key, r.event_name) for r in dim.collect()) == [(1, "Night"), (2, "Night II")]
    assert check_unique(dim, "event_id").first().occurrences == 2


def test_empty_target_means_full_load(spark):
    source = spark.createDataFrame([(1, T0)], "k int, loaded_at timestamp_ntz")
    empty = source.limit(0)
    assert high_water_filter(source, empty, "loaded_at").count() == 1
    assert high_water_filter(source, source, "loaded_at").count() == 0


def test_merge_upsert_replaces_whole_rows_and_deletes_nothing(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert sorted(merge_upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_first_wins_keeps_every_row_of_the_first_unit(spark):
    held = spark.createDataFrame([("K0",)], "k string")
    rows = spark.createDataFrame(
        [("K0", 1, "a"), ("K1", 1, "a"), ("K1", 1, "a"), ("K1", 2, "b"), (None, 2, "b")], "k string, unit int, f string"
    )
    kept = merge_insert_new(held, rows, "k", [F.col("unit")]).collect()
    assert sorted((r.k or "", r.unit) for r in kept) == [("", 2), ("K1", 1), ("K1", 1)]


def test_surrogate_and_sequence_numbers_span_ranges(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("g"), (F.col("id") * 13 % 1000).alias("o"))
    numbered = surrogate_keys(df, ["o"], "n", ranges=5)
    assert [r.n for r in numbered.orderBy("o").collect()] == list(range(1, 1001))
    seq = sequence_numbers(df, ["g"], ["o"], "s", ranges=5).groupBy("g").agg(F.min("s"), F.max("s"), F.count("*"))
    for row in seq.collect():
        assert (row[1], row[2]) == (1, row[3])


def test_latest_per_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([("a", None), ("a", "f1")], "k string, f string")
    assert latest_per_key(df, ["k"], [F.col("f").desc_nulls_last()]).first().f == "f1"


def test_amount_parsing_and_bins(spark):
    values = ["0", "50", "50.01", "200", "1000", "1000.01", " 12.5 ", "1,000", "n/a", "", "-3", None]
    df = spark.createDataFrame([(v,) for v in values], "a string").withColumn("v", plain_decimal(F.col("a")))
    labels = [r.b for r in df.select(bucket_label(F.col("v")).alias("b")).collect()]
    assert labels == [None, "small", "medium", "medium", "large", "enterprise", "small", None, None, None, None, None]


def test_pseudonym_matches_sha256_prefix(spark):
    import hashlib

    email = "someone@example.test"
    expected = hashlib.sha256(email.encode()).hexdigest()[:16]
    assert spark.range(1).select(pseudonym(F.lit(email))).first()[0] == expected


def test_documents(spark):
    texts = ['{"data":[1,{"a":2}]}', '{"a":1} x', '{"data":', "null", "[1]", ' "s" ', '{"a":1,"a":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("d", parse_document(F.col("t")))
    rows = df.select(F.col("d").isNotNull().alias("ok"), json_kind(F.col("d")).alias("k")).collect()
    assert [(r.ok, r.k) for r in rows] == [
        (True, "object"), (False, None), (False, None), (True, "null"), (True, "array"), (True, "string"), (True, "object"),
    ]


def test_pagination_bounds(spark):
    df = spark.createDataFrame([(i, T0 + dt.timedelta(minutes=i)) for i in range(1, 8)], "id int, ts timestamp_ntz")
    page = paginate(df, "ts", T0, T0 + dt.timedelta(minutes=7), [F.col("ts"), F.col("id")], page=2, per_page=3)
    assert [(r.id, r.page_pos, r.total, r.total_pages, r.has_more) for r in page.collect()] == [
        (4, 1, 7, 3, True), (5, 2, 7, 3, True), (6, 3, 7, 3, True)]
    uneven = [(i, T0 + dt.timedelta(seconds=i // 9 * (i % 5))) for i in range(60)]  # some times are shared by many rows
    many = spark.createDataFrame(uneven, "id int, ts timestamp_ntz").coalesce(1)
    ordered = [i for i, _ in sorted(uneven, key=lambda row: (row[1], row[0]))]
    for number in (1, 4, 9, 10):
        found = paginate(many, "ts", None, T0 + dt.timedelta(hours=1), [F.col("ts"), F.col("id")], page=number, per_page=7)
        assert [r.id for r in found.orderBy("page_pos").collect()] == ordered[7 * number - 7 : 7 * number]
    empty = paginate(df.limit(0), "ts", None, T0, [F.col("ts")], page=1, per_page=50)
    assert empty.count() == 0
    with pytest.raises(ValueError):
        paginate(df, "ts", None, T0, [F.col("ts")], page=1, per_page=501)


AUDIT = ("batch_id string, source_name string, entity_name string, stage_path string, run_id string, status string, "
         "record_count_expected bigint, record_count_loaded bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
         "error_message string")


def audit_row(batch, status, loaded=None, error=None, updated=T0):
    return (batch, "box", "box.tickets", f"tickets/batch_id={batch}/", None, status, 10, loaded, T0, updated, error)


def test_status_update_keeps_count_and_clears_error(spark):
    audit = spark.createDataFrame([audit_row("b1", "FAILED", 5, "boom"), audit_row("b1", "UPLOADED", 5, "boom")], AUDIT)
    updates = spark.createDataFrame(
        [(1, "b1", "BRONZE_COMPLETE", None, None, T0 + dt.timedelta(hours=1)),
         (2, "zz", "FAILED", 3, "x", T0 + dt.timedelta(hours=2))],
        "update_id bigint, batch_id string, status string, record_count bigint, error_message string, reported_at timestamp_ntz",
    )
    rows = update_batch_status(audit, updates).collect()
    assert len(rows) == 2
    assert all((r.status, r.record_count_loaded, r.error_message) == ("BRONZE_COMPLETE", 5, None) for r in rows)


def test_registration_is_idempotent(spark):
    audit = spark.createDataFrame([audit_row("b1", "UPLOADED")], AUDIT)
    batches = spark.createDataFrame([("b1", "box.tickets"), ("b2", "plain")], "batch_id string, entity_name string")
    once = register_batches(audit, batches, T0)
    twice = register_batches(once, batches, T0)
    assert once.count() == 2 and twice.count() == 2
    plain = twice.filter("batch_id = 'b2'").first()
    assert (plain.source_name, plain.stage_path, plain.status) == ("plain", "plain/batch_id=b2/", "UPLOADED")


def test_cursor_moves_only_after_complete_batches_and_never_back(spark):
    marks = spark.createDataFrame([("e", "2026-03-11T06:05:00Z", "b0", T0)],
                                  "entity_name string, last_watermark string, last_batch_id string, updated_at timestamp_ntz")
    proposals = spark.createDataFrame(
        [(1, "e", "2026-03-11T14:55:00+00:00", "b1", T0), (2, "e", "2026-03-11T15:05:00Z", "b2", T0),
         (3, "e", "2026-03-11T14:00:00Z", "b3", T0)],
        "proposal_id bigint, entity_name string, proposed_watermark string, batch_id string, proposed_at timestamp_ntz",
    )
    audit = spark.createDataFrame([audit_row("b1", "BRONZE_COMPLETE"), audit_row("b2", "FAILED"),
                                   audit_row("b3", "BRONZE_COMPLETE")], AUDIT)
    row = advance_watermarks(marks, proposals, audit, T0).first()
    assert (row.last_watermark, row.last_batch_id, row.advanced) == ("2026-03-11T14:55:00+00:00", "b1", True)
    ready = {r.batch_id: r.state for r in batch_readiness(proposals, audit).collect()}
    assert ready == {"b1": "ready", "b2": "failed", "b3": "ready"}


def test_contract_report_counts(spark):
    df = spark.createDataFrame([("a", "x"), ("a", None), (None, "y")], "k string, c string")
    rules = [Rule("m", "k", "not_null"), Rule("m", "k", "unique"), Rule("m", "c", "accepted_values", ("x",))]
    report = {(r.column_name, r.rule): (r.failures, r.passed) for r in contract_report(spark, {"m": df}, rules).collect()}
    assert report == {("k", "not_null"): (1, False), ("k", "unique"): (1, False), ("c", "accepted_values"): (1, False)}


def test_batch_row_counts_zero_when_nothing_landed(spark):
    rows = spark.createDataFrame([("b1",), ("b1",)], "batch_id string")
    batches = spark.createDataFrame([("b1",), ("b2",)], "batch_id string")
    assert sorted(batch_row_counts(rows, batches).collect()) == [("b1", 2), ("b2", 0)]


@pytest.mark.parametrize("text, valid", [
    ('{"data":[1]}', True), (' {"a":"]}"} ', True), ("12", True), ("null", True), ("[]", True),
    ('{"data":[1]}{"data":[2]}', False), ('{"a":1}}', False), ("1 2", False), ("true x", False), ("1, 2", False),
    ("1] [2", False), ('1} {"b":2', False), ("", False), ('{"data":[1', False),
])
def test_a_document_is_one_whole_json_value(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_document("t").isNotNull()).first()[0] == valid


def test_every_address_in_a_payload_gets_its_own_hash(spark):
    # Made-up addresses.
    text = '{"attendee_email": "a@x.test", "price":1.50, "guest":{"attendee_email":"b\\u0040x.test"}, "note":"attendee_email"}'
    found = pseudonymize_payload(spark.createDataFrame([(text,), (None,), ("{}",)], "ticket_data string")).collect()
    first, second = (hashlib.sha256(a.encode()).hexdigest()[:16] for a in ("a@x.test", "b@x.test"))
    assert found[0][0] == (f'{{"attendee_email_hash":"{first}", "price":1.50, "guest":{{"attendee_email_hash":"{second}"}},'
                           ' "note":"attendee_email"}')
    assert [r[0] for r in found[1:]] == [None, "{}"]


def test_cast_failures_keep_values_as_written(spark, tmp_path):
    content = '{"data":[{"price":123456789012.50},{"price":1e12},{"price":"abc"},{"price":2}]}'
    files = spark.createDataFrame([("t/batch_id=b/f.json", content)], "file_path string, content string")
    written, typed = quarantine_cast_failures(files, str(tmp_path / "held"))
    assert [r.raw_value for r in written.orderBy("record_pos").collect()] == ["123456789012.50", "1e12", '"abc"']
    assert typed.count() == 1


def test_a_failed_contract_stops_consumers(spark, tmp_path):
    report = spark.createDataFrame([("m", "c", "unique", 2, False)], "model string, column_name string, rule string, failures long, passed boolean")
    table = str(tmp_path / "status")
    with pytest.raises(RuntimeError):
        require_passed_run(spark, table)
    mark_run(report, table)
    with pytest.raises(RuntimeError):
        require_passed_run(spark, table)
    mark_run(report.filter("passed"), table)
    require_passed_run(spark, table)


def test_cursor_history_over_several_ranges(spark):
    # One busy entity: its proposals fill all ranges.
    steps = [(i, "busy", "b", (T0 + dt.timedelta(minutes=i * 37 % 101)).isoformat(), T0 + dt.timedelta(seconds=i)) for i in range(100)]
    proposals = spark.createDataFrame(steps, "proposal_id long, entity_name string, batch_id string, proposed_watermark string, proposed_at timestamp_ntz")
    audit = spark.createDataFrame([("b", "BRONZE_COMPLETE")], "batch_id string, status string")
    marks = spark.createDataFrame([("busy", (T0 + dt.timedelta(minutes=20)).isoformat())], "entity_name string, last_watermark string")
    cursor, expected = (T0 + dt.timedelta(minutes=20)).isoformat(), []
    for number, _, _, proposed, _ in steps:
        moved = dt.datetime.fromisoformat(proposed) > dt.datetime.fromisoformat(cursor)
        cursor = proposed if moved else cursor
        expected.append((number, "busy", moved, cursor))
    assert [tuple(row) for row in cursor_history(marks, proposals, audit).orderBy("proposal_id").collect()] == expected
