"""Declarative column rules and their evaluation.

Each check returns its violating rows and passes when there are none. A
contract report evaluates many rules with one pass per table for not-null and
accepted-value rules and one grouping per uniqueness rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_snapshot, write_snapshot

REPORT_SCHEMA = "model string, column_name string, rule string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Rule:
    model: str
    column: str
    rule: str  # not_null, unique or accepted_values
    values: tuple[str, ...] = field(default=())


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str] | str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts (NULLs are
    left to the not-null check)."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df
    for c in cols:
        present = present.filter(F.col(c).isNotNull())
    return present.groupBy(*cols).agg(F.count("*").alias("occurrences")).filter(F.col("occurrences") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside ``values`` (exact comparison)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def _row_rule_counts(df: DataFrame, rules: Sequence[Rule]) -> list:
    exprs = []
    for rule in rules:
        if rule.rule == "not_null":
            failed = F.col(rule.column).isNull()
        else:
            failed = F.col(rule.column).isNotNull() & ~F.col(rule.column).isin(list(rule.values))
        exprs.append(F.count_if(failed).alias(f"_{len(exprs)}"))
    return exprs


def contract_report(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: model, column_name, rule, failures and passed."""
    parts: list[DataFrame] = []
    for model, df in tables.items():
        row_rules = [r for r in rules if r.model == model and r.rule in ("not_null", "accepted_values")]
        if row_rules:
            counts = df.agg(*_row_rule_counts(df, row_rules))
            stacked = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(r.model).alias("model"),
                            F.lit(r.column).alias("column_name"),
                            F.lit(r.rule).alias("rule"),
                            F.col(f"_{i}").cast("bigint").alias("failures"),
                        )
                        for i, r in enumerate(row_rules)
                    ]
                )
            )
            parts.append(counts.select(stacked.alias("r")).select("r.*"))
        for r in rules:
            if r.model == model and r.rule == "unique":
                dupes = check_unique(df, r.column)
                parts.append(
                    dupes.agg(F.count("*").cast("bigint").alias("failures")).select(
                        F.lit(r.model).alias("model"),
                        F.lit(r.column).alias("column_name"),
                        F.lit(r.rule).alias("rule"),
                        "failures",
                    )
                )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def contract_passed(report: DataFrame) -> bool:
    """True when every rule passed; downstream loads are blocked otherwise."""
    return report.filter(~F.col("passed")).isEmpty()


def mark_run(report: DataFrame, table: str) -> None:
    """Store whether a run passed its contracts, as one row: ``passed`` and ``failed_rules``."""
    failed = F.count_if(~F.col("passed"))
    write_snapshot(report.agg((failed == 0).alias("passed"), failed.alias("failed_rules")), table)


def require_passed_run(spark: SparkSession, table: str) -> None:
    """Stop a consumer when the last run failed its contracts, or none was stored."""
    status = read_snapshot(spark, table)
    last = status.first() if status is not None else None
    if last is None or not last["passed"]:
        raise RuntimeError("the last run failed its data contracts" if last else "no run was stored yet")
