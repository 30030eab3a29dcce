"""Data contracts of tables kept in parts, checked only where an update changed them.

The failures of every part are stored beside the data folder that they were counted in. An
update writes new folders for the parts it touches, so only those are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.quality import Rule, contract_report
from tidemark.plans.tickets import MODEL_RULES, gold_dim_events, update_revenue, update_silver
from tidemark.session import scratch_dir
from tidemark.sources.tables import NULL_PART, Snapshot, key_part, read_table, update_table

RULE = ["model", "column_name", "rule"]


def failures_by_part(rows: DataFrame, part: Column, rules: Sequence[Rule]) -> DataFrame:
    """``part`` and each rule's failures in it: rows, or repeated values for a uniqueness rule."""
    placed = rows.withColumn("_part", F.coalesce(part.cast("string"), F.lit(NULL_PART)))
    found = []
    for rule in rules:
        value = F.col(rule.column)
        if rule.rule == "unique":
            repeats = placed.groupBy("_part", rule.column).agg((value.isNotNull() & (F.count("*") > 1)).alias("failed"))
            found.append(repeats.groupBy("_part").agg(F.count_if("failed").alias("failures")).select(
                "_part", *(F.lit(v).alias(n) for n, v in zip(RULE, (rule.model, rule.column, rule.rule))), "failures"))
    by_row = [rule for rule in rules if rule.rule != "unique"]
    if by_row:
        counts = [F.count_if(F.col(r.column).isNull() if r.rule == "not_null" else ~F.col(r.column).isin(list(r.values)))
                  for r in by_row]
        named = F.array(*(F.struct(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                                   F.lit(r.rule).alias("rule"), count.alias("failures")) for r, count in zip(by_row, counts)))
        found.append(placed.groupBy("_part").agg(named.alias("counts")).select("_part", F.inline("counts")))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def report_on_changes(spark: SparkSession, state: Snapshot, part: Column, rules: Sequence[Rule], counts_table: str,
                      key: str | None = None) -> DataFrame:
    """The contract report of ``state``, reading only parts that ``counts_table`` has no counts of.

    ``part`` gives a row's part, and ``key`` is the column by whose hash the table is parted,
    if it is: equal keys are always in one part, so this column alone can have a uniqueness
    rule. The counts are those of one list of ``rules``; another list needs a table of its own.
    """
    if any(rule.rule == "unique" and rule.column != key for rule in rules):
        raise ValueError("only the column that a table is parted by can be checked for uniqueness part by part")
    folders = spark.createDataFrame(list(state.parts.items()), "_part string, folder string")  # one row a part

    def bring_up_to_date(counts: DataFrame | None) -> DataFrame:
        known = {row.folder for row in counts.select("folder").distinct().collect()} if counts else set()
        changed = [name for name, folder in state.parts.items() if folder not in known]
        fresh = failures_by_part(state.read(spark, changed), part, rules).join(F.broadcast(folders), "_part").drop("_part")
        return counts.join(F.broadcast(folders), "folder", "left_semi").unionByName(fresh) if counts else fresh

    totals = update_table(spark, counts_table, bring_up_to_date).groupBy(*RULE).agg(F.sum("failures").alias("failures"))
    declared = spark.createDataFrame([(r.model, r.column, r.rule) for r in rules], "model string, column_name string, rule string")
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return declared.join(totals, RULE, "left").select(*RULE, failures.alias("failures"), (failures == 0).alias("passed"))


def contract_after_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract of all models after an incremental update, checked in the parts that it changed.

    Silver and revenue are built from the loads up to 2025-10-01 and checked, then updated with
    all later loads and checked again. The event dimension is small and checked in full.
    """
    bronze, root = read_table(spark, tables_dir, "raw_tickets"), scratch_dir(spark, "contracts")
    silver = revenue = None
    for loads in (bronze.filter(F.col("loaded_at") <= ntz("2025-10-01 00:00:00")), bronze):
        before, silver = silver, update_silver(loads, f"{root}/silver")
        revenue = update_revenue(spark, before, silver, f"{root}/revenue")
        rules = {model: [rule for rule in MODEL_RULES if rule.model == model] for model in ("fact_tickets", "dim_events", "fact_revenue")}
        tickets = report_on_changes(spark, silver, key_part("ticket_id"), rules["fact_tickets"], f"{root}/ticket_counts", "ticket_id")
        days = report_on_changes(spark, revenue, F.col("revenue_date"), rules["fact_revenue"], f"{root}/revenue_counts")
    events = contract_report(spark, {"dim_events": gold_dim_events(silver.read(spark))}, rules["dim_events"])
    return tickets.unionByName(days).unionByName(events)
