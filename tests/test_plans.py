"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.plans import tickets
from tidemark.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def tables(data_dir):
    path = f"{data_dir}/sf0.001"
    if not os.path.isdir(path):
        pytest.skip("sf0.001 tables are not present")
    return path


def test_silver_keeps_top_row_per_key_before_the_shuffle(spark, tables):
    plan = plan_of(spark, tickets.silver_fact_tickets(read_table(spark, tables, "raw_tickets")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ReadSchema: struct<batch_id:string,ticket_data:string,source_file:string,loaded_at:timestamp_ntz,record_pos:int>" in plan


def test_incremental_silver_pushes_the_high_water_mark_to_the_scan(spark, tables):
    bronze = read_table(spark, tables, "raw_tickets")
    prior = tickets.silver_fact_tickets(bronze.filter(F.col("loaded_at") <= ntz(dt.datetime(2025, 9, 20))))
    prior = spark.createDataFrame(prior.collect(), prior.schema)
    plan = plan_of(spark, tickets.silver_fact_tickets(bronze, existing=prior))
    assert "GreaterThan(loaded_at," in plan


def test_revenue_aggregates_partially_before_the_shuffle(spark, tables):
    plan = plan_of(spark, tickets.gold_fact_revenue(tickets.silver_fact_tickets_full_job(spark, tables)))
    assert "partial_sum" in plan and "partial_count" in plan
