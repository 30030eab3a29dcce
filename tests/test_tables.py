"""Snapshots under several writers, and tables kept in parts. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidemark.operators.quality import Rule, contract_report
from tidemark.plans.changed_contracts import report_on_changes
from tidemark.plans.silver_columns import add_payload_columns
from tidemark.plans.tickets import gold_fact_revenue, silver_fact_tickets, update_revenue, update_silver
from tidemark.session import persist_compact, scratch_dir
from tidemark.sources import tables
from tidemark.sources.tables import TableMoved, key_part, read_snapshot, snapshot, update_table, write_snapshot

T0 = dt.datetime(2026, 1, 1)
LANDED = "batch_id string, ticket_data string, source_file string, loaded_at timestamp_ntz, record_pos int"


def landed(spark, tickets, hour):
    """Landed records of (ticket_id, day of January, price, status)."""
    return spark.createDataFrame([(f"b{hour}", json.dumps({
        "ticket_id": key, "event_id": "EV-1", "event_name": "N", "venue": "V", "category": "VIP", "price": price, "currency": "USD",
        "status": status, "purchase_timestamp": f"2026-01-{day:02d}T10:00:00Z" if day else None, "attendee_email_hash": "00"}),
        f"f{hour}", T0 + dt.timedelta(hours=hour), i) for i, (key, day, price, status) in enumerate(tickets)], LANDED)


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_of_two_writers_none_loses_its_update(spark):
    table = scratch_dir(spark, "writers") + "/state"
    write_snapshot(spark.createDataFrame([("start",)], "name string"), table)
    seen = []

    def add_slowly(rows):
        if not seen:  # another writer commits between this one's read and its write
            update_table(spark, table, lambda current: current.union(spark.createDataFrame([("fast",)], "name string")))
        seen.append(rows.count())
        return rows.union(spark.createDataFrame([("slow",)], "name string"))

    update_table(spark, table, add_slowly)
    assert seen == [1, 2]
    assert sorted(row.name for row in read_snapshot(spark, table).collect()) == ["fast", "slow", "start"]
    with pytest.raises(TableMoved):
        write_snapshot(read_snapshot(spark, table), table, replaces=snapshot(spark, table).version - 1)


def test_a_one_ticket_update_rewrites_one_part_and_its_days(spark):
    root = scratch_dir(spark, "parts")
    silver, revenue = f"{root}/silver", f"{root}/revenue"
    first = landed(spark, [(f"K{i}", 1 + i % 9, 10.0 + i, "confirmed") for i in range(60)] + [("none", None, 5.0, "confirmed")], 1)
    before = update_silver(first, silver)
    days = update_revenue(spark, None, before, revenue)
    assert len(days.parts) == 10
    records = first
    for hour, ticket, rewritten in ((2, ("K7", 20, 1.0, "pending"), 2), (3, ("none", None, 5.0, "refunded"), 1), (4, ("K7", 20, 1.0, "pending"), 1)):
        records = records.union(landed(spark, [ticket], hour))
        after = update_silver(records, silver)
        assert sum(folder != before.parts[part] for part, folder in after.parts.items()) == 1
        changed = update_revenue(spark, before, after, revenue)
        parts = set(days.parts) | set(changed.parts)
        assert sum(days.parts.get(part) != changed.parts.get(part) for part in parts) == rewritten
        assert same(after.read(spark), silver_fact_tickets(records))
        assert same(changed.read(spark), gold_fact_revenue(silver_fact_tickets(records)))
        before, days = after, changed
    assert after.read(spark, []).isEmpty()


def with_seat(records, seat):
    """The records with a seat in their payloads."""
    return records.withColumn("ticket_data", F.concat(F.expr("left(ticket_data, length(ticket_data) - 1)"), F.lit(f', "seat": {seat}}}')))


def test_added_columns_are_filled_and_kept_up(spark):
    root = scratch_dir(spark, "columns")
    silver, revenue = f"{root}/silver", f"{root}/revenue"
    sold = [("A", 1, 1.0, "confirmed"), ("B", 2, 2.0, "confirmed")]
    early = with_seat(landed(spark, sold, 1), '"old"').union(with_seat(landed(spark, sold[:1], 2), '"12F"')).union(landed(spark, sold[1:], 2))
    before = update_silver(early, silver)
    days = update_revenue(spark, None, before, revenue)
    skipped = with_seat(landed(spark, [("A", 1, 9.0, "confirmed")], 2), '"late"').withColumn("batch_id", F.lit("b9"))
    added = add_payload_columns(early.union(skipped), silver, ["seat"])  # Silver never took the skipped record
    seats = {row.ticket_id: row.seat for row in added.read(spark).collect()}
    assert seats == {"A": "12F", "B": None}
    assert same(added.read(spark).drop("seat"), before.read(spark)) and "seat" not in before.read(spark).columns
    assert update_revenue(spark, before, added, revenue).parts == days.parts
    assert add_payload_columns(early, silver, ["seat"]).version == added.version
    later = with_seat(landed(spark, [("B", 2, 3.0, "confirmed"), ("C", 3, 1.0, "confirmed")], 3), "[1, 2]")
    after = update_silver(early.union(later), silver)
    assert {row.ticket_id: row.seat for row in after.read(spark).collect()} == {"A": "12F", "B": "[1,2]", "C": "[1,2]"}
    assert same(update_revenue(spark, added, after, revenue).read(spark), gold_fact_revenue(after.read(spark)))
    with pytest.raises(ValueError):
        add_payload_columns(early, f"{root}/missing", ["seat"])


def test_contracts_are_checked_in_changed_parts_only(spark, monkeypatch):
    root = scratch_dir(spark, "contracts")
    rules = [Rule("t", "id", "unique"), Rule("t", "id", "not_null"), Rule("t", "kind", "accepted_values", ("a", "b"))]
    rows = spark.createDataFrame([(f"K{i}", "a") for i in range(50)] + [("K1", "x"), ("K1", None), (None, "b"), (None, "b")], "id string, kind string")
    placed = rows.withColumn("_part", key_part("id"))
    first = tables.replace_parts(placed, "_part", f"{root}/t", None, None)
    part = placed.filter("id = 'K1'").first()["_part"]
    mended = placed.filter((F.col("_part") == part) & (F.col("kind") == "a")).union(placed.filter(f"id = 'K2' AND _part = {part}"))
    second = tables.replace_parts(mended, "_part", f"{root}/t", [part], first)
    read, original = [], tables.Snapshot.read
    monkeypatch.setattr(tables.Snapshot, "read", lambda self, spark, parts=None: read.append(parts) or original(self, spark, parts))
    for state in (first, second, second):
        found = report_on_changes(spark, state, key_part("id"), rules, f"{root}/counts", "id")
        assert same(found, contract_report(spark, {"t": original(state, spark)}, rules))
    assert [parts for parts in read if parts is not None] == [list(first.parts), [str(part)], []]
    with pytest.raises(ValueError):
        report_on_changes(spark, second, key_part("id"), [Rule("t", "kind", "unique")], f"{root}/other", "id")


def test_an_update_without_rows_keeps_all_parts(spark):
    table = scratch_dir(spark, "parts") + "/silver"
    first = update_silver(landed(spark, [("A", 1, 1.0, "confirmed")], 1), table)
    again = update_silver(landed(spark, [("A", 1, 1.0, "confirmed")], 1), table)
    assert again.version == first.version + 1 and again.parts == first.parts


def test_parts_of_any_name_can_be_read(spark):
    table = scratch_dir(spark, "parts") + "/days"
    rows = spark.createDataFrame([(1, T0.date()), (2, None)], "n int, day date")
    state = tables.replace_parts(rows, "day", table, None, None)
    assert [r.n for r in state.read(spark, [None]).collect()] == [2]
    assert [r.n for r in state.read(spark, [T0.date()]).collect()] == [1]
    assert state.read(spark).agg(F.sum("n")).first()[0] == 3


def test_persisted_rows_leave_out_empty_partitions(spark):
    counts = persist_compact(spark.range(10).groupBy(F.col("id") % 10).count())
    try:
        assert counts.count() == 10 and counts.rdd.getNumPartitions() == 1
    finally:
        counts.unpersist()
