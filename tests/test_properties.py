"""Properties over generated landed records (all made up for the tests)."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.state import advance_watermarks
from tidemark.plans.tickets import gold_fact_revenue, silver_fact_tickets

T0 = dt.datetime(2026, 3, 1)
BRONZE = "batch_id string, ticket_data string, source_file string, loaded_at timestamp_ntz, record_pos int"
STATUSES = ["confirmed", "pending", "cancelled", "refunded", "Confirmed", None]

record = st.fixed_dictionaries({
    "ticket": st.integers(0, 15),
    "status": st.sampled_from(STATUSES),
    "price": st.one_of(st.none(), st.decimals(min_value=1, max_value=900, places=2, allow_nan=False)),
    "event": st.sampled_from(["EV-1", "EV-2", None]),
    "load": st.integers(0, 5),
    "day": st.integers(1, 3),
})

def ordered(rows):
    return sorted(rows, key=lambda row: tuple((v is None, str(v)) for v in row))


FAST = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def as_bronze(spark, records):
    rows = []
    for pos, r in enumerate(records):
        payload = {"ticket_id": None if r["ticket"] == 0 else f"T-{r['ticket']}", "event_id": r["event"],
                   "event_name": "N", "venue": "V", "category": "VIP",
                   "price": None if r["price"] is None else float(r["price"]), "currency": "USD",
                   "status": r["status"], "purchase_timestamp": f"2026-03-0{r['day']}T10:00:00Z",
                   "attendee_email_hash": "0000000000000000"}
        rows.append((f"b{r['load']}", json.dumps(payload), f"f{r['load']}", T0 + dt.timedelta(hours=r["load"]), pos))
    return spark.createDataFrame(rows, BRONZE)


@FAST
@given(st.lists(record, min_size=1, max_size=40), st.integers(0, 5))
def test_incremental_silver_equals_full_rebuild(spark, records, cutoff):
    bronze = as_bronze(spark, records)
    prior = silver_fact_tickets(bronze.filter(F.col("loaded_at") <= F.lit(str(T0 + dt.timedelta(hours=cutoff))).cast("timestamp_ntz")))
    prior = spark.createDataFrame(prior.collect(), prior.schema)
    assert ordered(silver_fact_tickets(bronze, existing=prior).collect()) == ordered(silver_fact_tickets(bronze).collect())


@FAST
@given(st.lists(record, min_size=1, max_size=40), st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, records, partitions):
    bronze = as_bronze(spark, records)
    spread = bronze.repartition(partitions)
    assert ordered(gold_fact_revenue(silver_fact_tickets(spread)).collect()) == ordered(
        gold_fact_revenue(silver_fact_tickets(bronze)).collect()
    )


@FAST
@given(st.lists(record, min_size=1, max_size=40))
def test_gold_totals_equal_filtered_silver(spark, records):
    silver = silver_fact_tickets(as_bronze(spark, records))
    revenue = silver.filter(F.col("ticket_status").isNotNull() & ~F.col("ticket_status").isin("cancelled", "refunded"))
    gold = gold_fact_revenue(silver).agg(F.sum("total_tickets"), F.sum("total_revenue")).first()
    expected = revenue.agg(F.count("*"), F.sum("price")).first()
    assert (gold[0] or 0, gold[1]) == (expected[0], expected[1])


AUDIT = ("batch_id string, source_name string, entity_name string, stage_path string, run_id string, status string, "
         "record_count_expected bigint, record_count_loaded bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
         "error_message string")


@FAST
@given(st.lists(st.tuples(st.integers(0, 59), st.sampled_from(["BRONZE_COMPLETE", "FAILED", "UPLOADED", None])),
                min_size=1, max_size=12))
def test_cursor_never_moves_to_an_incomplete_batch(spark, proposals):
    marks = spark.createDataFrame([("e", "2026-03-01T00:30:00Z", "b0", T0)],
                                  "entity_name string, last_watermark string, last_batch_id string, updated_at timestamp_ntz")
    rows = [(i, "e", f"2026-03-01T00:{minute:02d}:00+00:00", f"b{i + 1}", T0) for i, (minute, _) in enumerate(proposals)]
    props = spark.createDataFrame(rows, "proposal_id bigint, entity_name string, proposed_watermark string, batch_id string, "
                                        "proposed_at timestamp_ntz")
    audit = spark.createDataFrame(
        [(f"b{i + 1}", "s", "e", "p", None, status, 1, 1, T0, T0, None) for i, (_, status) in enumerate(proposals)], AUDIT
    )
    row = advance_watermarks(marks, props, audit, T0).first()
    complete = {f"b{i + 1}": minute for i, (minute, status) in enumerate(proposals) if status == "BRONZE_COMPLETE"}
    if row.advanced:
        assert row.last_batch_id in complete and complete[row.last_batch_id] == max(complete.values()) > 30
    else:
        assert row.last_batch_id == "b0" and (not complete or max(complete.values()) <= 30)
