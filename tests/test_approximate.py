"""Approximate aggregates against exact brute-force answers, within the
stated error bounds."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans import orchestration, tickets
from tidemark.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def _tables(data_dir, folder):
    path = f"{data_dir}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"{folder} tables are not present")
    return path


def _rank_ok(sorted_values, value, q):
    """Some copy of ``value`` has a 1-based rank r with |r - q n| <= 0.01 n + 1."""
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_attendees_within_bounds(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    estimate = tickets.approx_distinct_attendees_job(spark, tables)
    silver = tickets.silver_fact_tickets(read_table(spark, tables, "raw_tickets"))
    exact = silver.groupBy("event_id", F.to_date("purchase_timestamp").alias("purchase_date")).agg(
        F.count("*").alias("exact_tickets"), F.count_distinct("attendee_email_hash").alias("exact")
    )
    rows = estimate.join(exact, [estimate.event_id.eqNullSafe(exact.event_id),
                                 estimate.purchase_date.eqNullSafe(exact.purchase_date)], "full_outer").collect()
    assert all(r.tickets == r.exact_tickets for r in rows)
    close = [abs(r.attendees - r.exact) <= 0.05 * r.exact + 1 for r in rows]
    assert all(abs(r.attendees - r.exact) <= 0.15 * r.exact + 2 for r in rows)
    assert sum(close) >= 0.95 * len(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quantiles_are_prices_of_the_right_rank(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    estimate = {r.category: r for r in tickets.approx_price_quantiles_job(spark, tables).collect()}
    silver = tickets.silver_fact_tickets(read_table(spark, tables, "raw_tickets")).filter(F.col("price").isNotNull())
    groups = silver.groupBy("category").agg(F.sort_array(F.collect_list("price")).alias("prices")).collect()
    assert len(groups) == len(estimate)
    for group in groups:
        row = estimate[group.category]
        assert row.prices == len(group.prices)
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert _rank_ok(group.prices, value, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_are_latencies_of_the_right_rank(spark, data_dir, folder):
    tables = _tables(data_dir, folder)
    estimate = {r.entity_name: r for r in orchestration.approx_batch_latency_quantiles_job(spark, tables).collect()}
    audit = read_table(spark, tables, "batch_audit").filter(F.col("status") == "BRONZE_COMPLETE")
    latency = F.timestamp_diff("MICROSECOND", "created_at", "updated_at") / 1_000_000.0
    groups = audit.groupBy("entity_name").agg(F.sort_array(F.collect_list(latency)).alias("values")).collect()
    assert len(groups) == len(estimate)
    for group in groups:
        row = estimate[group.entity_name]
        assert row.batches == len(group.values)
        assert _rank_ok(group.values, row.p50, 0.5) and _rank_ok(group.values, row.p95, 0.95)
