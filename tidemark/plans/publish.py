"""Publishing Gold builds, and compacting Bronze, while others read the tables."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.literals import ntz
from tidemark.operators.quality import contract_passed, mark_run
from tidemark.plans.tickets import gold_dim_events, gold_fact_revenue, model_contract_report, silver_fact_tickets
from tidemark.session import scratch_dir
from tidemark.sources.tables import Snapshot, materialize_table, read_snapshot, read_table, snapshot, write_snapshot

FIRST_BUILD_LOADS = dt.datetime(2025, 10, 1)
ROWS_PER_FILE = 1_000_000


def stored(df: DataFrame, table: str) -> Snapshot:
    """``df`` as the next snapshot of a table that nobody else writes."""
    write_snapshot(df, table)
    return snapshot(df.sparkSession, table)


def build_gold(bronze: DataFrame, root: str) -> tuple[DataFrame, dict[str, Snapshot]]:
    """Build Silver and both Gold tables as new snapshots: (Silver, the Gold ones).
    Consumers do not see them until they are published."""
    silver = materialize_table(silver_fact_tickets(bronze), root, "silver", "fact_tickets")
    return silver, {"dim_events": stored(gold_dim_events(silver), f"{root}/gold/dim_events"),
                    "fact_revenue": stored(gold_fact_revenue(silver), f"{root}/gold/fact_revenue")}


def publish(spark: SparkSession, root: str, built: dict[str, Snapshot]) -> None:
    """Point consumers to new snapshots. The one row that names them all is one small
    snapshot itself, so that all tables switch together."""
    row = tuple(json.dumps(asdict(state)) for state in built.values())
    write_snapshot(spark.createDataFrame([row], list(built)).coalesce(1), f"{root}/gold/published")


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Gold table as consumers see it."""
    return Snapshot(**json.loads(read_snapshot(spark, f"{root}/gold/published").first()[name])).read(spark)


def publish_if_passed(spark: SparkSession, root: str, silver: DataFrame, built: dict[str, Snapshot]) -> bool:
    """Check a build against the data contract, store report and verdict, and publish it only
    if every rule passed."""
    tables = {name: state.read(spark) for name, state in built.items()}
    report = materialize_table(model_contract_report(spark, silver, tables["dim_events"], tables["fact_revenue"]),
                               root, "gold", "contract_report")
    mark_run(report, f"{root}/gold/run_status")
    passed = contract_passed(report)
    if passed:
        publish(spark, root, built)
    return passed


def gated_gold_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue as consumers read it after a new build was checked, and which build it is.
    The previous build holds the loads up to 2025-10-01."""
    root, bronze = scratch_dir(spark, "publish"), read_table(spark, tables_dir, "raw_tickets")
    publish(spark, root, build_gold(bronze.filter(F.col("loaded_at") <= ntz(FIRST_BUILD_LOADS)), root)[1])
    passed = publish_if_passed(spark, root, *build_gold(bronze, root))
    return read_published(spark, root, "fact_revenue").withColumn("build", F.lit("new" if passed else "previous"))


def count_files(table: DataFrame) -> int:
    """Data files that hold rows of a stored table."""
    return table.select(F.col("_metadata.file_path").alias("file")).distinct().count()


def compact_by_day(spark: SparkSession, table: str, columns: Sequence[str], time_col: str = "loaded_at",
                   rows_per_file: int = ROWS_PER_FILE) -> tuple[int, int]:
    """Rewrite a table's newest snapshot with few files a day: (files before, files after).

    A day gets at most one file for each started ``rows_per_file`` rows. ``columns`` are kept
    as they are; columns that only name folders of the old layout are left out. Readers see
    the old snapshot until the new one is complete.
    """
    old = read_snapshot(spark, table)
    rows = old.select(*columns).withColumn("day", F.to_date(time_col))
    sizes = rows.groupBy("day").agg(F.ceil(F.count("*") / rows_per_file).alias("_files"))
    # One row a day, and a table has few days, whatever its size.
    sizes = F.broadcast(sizes.withColumnRenamed("day", "_day"))
    placed = rows.join(sizes, F.col("day").eqNullSafe(F.col("_day"))).withColumn(
        "_file", F.pmod(F.xxhash64(*columns), "_files")).drop("_day", "_files")
    new = write_snapshot(placed.repartition("day", "_file").drop("_file"), table, partition_by=["day"])
    return count_files(old), count_files(spark.read.parquet(new))
