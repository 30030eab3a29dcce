"""Secrets in files, with a ledger of what has been scanned.

Every version of a file is known by the SHA-256 of its text. The ledger lists each such
blob with the rules it was scanned with and what they found. A run scans a text once,
however many paths hold it, and only with rules it has not met; changing a rule's pattern
gives it a new version. Findings are then joined back to all paths.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_texts
from tidemark.llm.spans import Kind, find_spans, joined_spans
from tidemark.session import scratch_dir
from tidemark.sources import hadoop_fs

VALUE = "A-Za-z0-9+/_.=-"
RULES = [
    Kind("assign", rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([{VALUE}]+)""", "[:=]", 1),
    Kind("access", "AKIA[A-Z0-9]{16,}+", "AKIA"),
    Kind("hex", "(?<![0-9a-f])[0-9a-f]{24,}+", "[0-9a-f]{24}"),
    Kind("private_key", "-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", "-----BEGIN"),
    Kind("vendor_token", r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})",
         "gh[pousr]_|xox[abprs]-|AIza"),
    Kind("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++", "eyJ"),
]
BASE = ("assign", "access", "hex")
MIN_VALUE = 6  # characters of an assigned value
FINDINGS = "array<struct<start: bigint, number: int, end: bigint, kind: string>>"


def rule_version(rule: Kind) -> str:
    """Name of a rule and its pattern: the same rule with another pattern is a new one."""
    return f"{rule.name}@{hashlib.sha256(rule.pattern.encode()).hexdigest()[:12]}"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows: ``blob``, ``rules`` scanned by version, and ``findings``."""
    schema = f"blob string, rules array<string>, findings {FINDINGS}"
    if not hadoop_fs.exists(spark, ledger):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def scan_unseen(blobs: DataFrame, ledger: str, rules: list[Kind] = RULES) -> None:
    """Scan ``blobs`` (``blob``, ``text``) with the rules the ledger lacks for them, and add the results.

    Spark's commit makes all rows of a run appear together, so a failed run leaves the
    ledger as it was and can be repeated.
    """
    spark = blobs.sparkSession
    versions = {rule_version(rule): rule for rule in rules}
    known = (read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
             .where(F.col("rule").isin(*versions)).groupBy("blob").agg(F.collect_set("rule").alias("known")))
    wanted = F.array(*map(F.lit, versions))
    due = (blobs.dropDuplicates(["blob"]).join(known, "blob", "left")
           .withColumn("rules", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))))
           .where(F.size("rules") > 0).drop("known").withColumn("row", F.col("blob")))
    named = F.transform("rules", lambda rule: F.substring_index(rule, "@", 1))
    real = F.col("kind").isNotNull() & ((F.col("kind") != "assign") | (F.char_length("value") >= MIN_VALUE))
    found = F.collect_list(F.when(real, F.struct("start", "number", "end", "kind")))
    (find_spans(due, rules, wanted=named).groupBy("row")
     .agg(F.first("blob").alias("blob"), F.first("rules").alias("rules"), found.alias("findings")).drop("row")
     .write.mode("append").parquet(ledger))


def find_secrets(files: DataFrame, ledger: str, rules: list[Kind] = RULES) -> DataFrame:
    """Secrets in every row of ``files`` (``doc_id``, ``text``), by way of the ledger's folder.

    Returns ``doc_id``, the base rules' counts, ``base_sha256`` and ``spans``. Null texts are
    empty. Rows with the same text have the same findings, and repeated rows stay.
    """
    spark = files.sparkSession
    named = files.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    scan_unseen(named.select("blob", "text"), ledger, rules)

    def count(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind).alias(f"n_{kind}")

    current = F.array(*(F.lit(rule_version(rule)) for rule in rules))
    # A blob can also have findings of rules that have changed since; these no longer count.
    scanned_with = F.array_intersect("rules", current)
    valid = F.transform(scanned_with, lambda rule: F.substring_index(rule, "@", 1))
    finding = F.explode_outer(F.filter("findings", lambda found: F.array_contains(valid, found["kind"]))).alias("finding")
    by_blob = (read_ledger(spark, ledger).where(F.arrays_overlap("rules", current))
               .select("blob", finding).select("blob", "finding.*").distinct().groupBy("blob")
               .agg(*map(count, BASE), F.sha2(joined_spans(F.col("kind").isin(*BASE)), 256).alias("base_sha256"),
                    joined_spans(F.col("kind").isNotNull()).alias("spans")))
    return named.select("doc_id", "blob").join(by_blob, "blob").drop("blob")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, scanned with a new ledger."""
    return find_secrets(read_texts(spark, tables_dir), scratch_dir(spark, "secrets") + "/ledger")
