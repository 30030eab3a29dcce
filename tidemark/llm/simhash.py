"""SimHash near-duplicates: documents whose fingerprints differ in at most two bits.

Fingerprints are looked up through an index with one table for each 32-bit half. Two
fingerprints within two bits agree on one half, or differ in one bit of each. So it is
enough to look up the neighbours at one bit of the upper half, and the lower half as it
is; complete distances are checked on what the tables return.

Many different fingerprints can share one half, as large families of near copies do.
Pairing all of them would grow with the square of the family. Crowded table entries are
therefore resolved by the neighbours of whole fingerprints: two fingerprints are within
two bits exactly if they share a neighbour at one bit, and at most 65 share any one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.common import free_name, map_batches, read_texts, written
from tidemark.llm.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWD = 64  # different fingerprints in one table entry beyond which it counts as crowded
HALF = 0xFFFFFFFF


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; 0 if it has no words.

    A bit is set if more than half of the shingles' hashes have it. A text shorter than
    a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lowers A-Z only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, name: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the fingerprint of ``text`` as the long column ``name``."""
    schema = StructType([*documents.schema, StructField(name, LongType())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints.view(np.int64))],
                                          [*batch.schema.names, name])

    return map_batches(documents, work, schema)


def linked_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints ``f`` within two bits of each other.

    ``prints`` has distinct fingerprints. Two of them within two bits are joined by a
    link, or by two links through a third one.
    """
    entry = F.posexplode(F.array(F.expr("shiftrightunsigned(f, 32)"), F.expr(f"f & {HALF}L")))
    table = prints.select("f", entry.alias("half", "part"))
    # The one of a pair that lacks the bit looks up the other, so only clear bits are flipped.
    flipped = F.expr("transform(filter(sequence(32, 63), i -> (shiftright(f, i) & 1L) = 0L),"
                     " i -> shiftrightunsigned(f, 32) | shiftleft(1L, i - 32))")
    lookups = table.union(prints.select("f", F.lit(0), F.explode(flipped)))
    crowded = table.groupBy("half", "part").count().where(F.col("count") > crowd).select("half", "part")

    found = (lookups.withColumnRenamed("f", "a")
             .join(table.join(crowded, ["half", "part"], "left_anti").withColumnRenamed("f", "b"), ["half", "part"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)))

    members = lookups.join(crowded, ["half", "part"], "left_semi").select("f").distinct()
    neighbours = F.expr("concat(array(f), transform(sequence(0, 63), i -> f ^ shiftleft(1L, i)))")
    shared = (members.select("f", F.explode(neighbours).alias("point"))
              .groupBy("point").agg(F.min("f").alias("a"), F.collect_list("f").alias("near"))
              .where(F.size("near") > 1).select("a", F.explode("near").alias("b")).where("a != b"))
    return found.select("a", "b").union(shared)


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ
    in at most two bits. Texts without words, null ones included, have fingerprint zero
    and are linked like any other. Repeated rows stay, each with the same result. A null
    ``doc_id`` is never the smallest; a component of such rows only has a null id.
    """
    prints = written(with_fingerprints(documents.select("doc_id", "text"), "f", shingle_words).drop("text"), "prints")
    return _labelled(prints).select("doc_id", F.col("f").alias("fingerprint"), "component_id")


def _labelled(prints: DataFrame) -> DataFrame:
    """``prints`` with its component's smallest ``doc_id`` and ``root`` fingerprint."""
    distinct = written(prints.groupBy("f").agg(F.min("doc_id").alias("first")), "prints")
    roots = component_roots(linked_fingerprints(distinct.select("f")))
    rooted = distinct.join(roots.withColumnRenamed("node", "f"), "f", "left").withColumn("root", F.coalesce("root", "f"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.select("f", "root").join(smallest, "root"), "f")


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so groups that share an id, or have none,
    keep a row each.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = written(with_fingerprints(texts, "f", shingle_words).drop("text"), "prints")
    first = _labelled(prints).groupBy("root").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "text_hash")).alias("first"))
    own, chosen_id, chosen_hash = (free_name(documents, name) for name in ("text_hash", "chosen", "chosen_hash"))
    chosen = first.select(F.col("first.doc_id").alias(chosen_id), F.col("first.text_hash").alias(chosen_hash))
    same_row = F.col("doc_id").eqNullSafe(F.col(chosen_id)) & (F.col(own) == F.col(chosen_hash))
    kept = documents.withColumn(own, F.xxhash64("text")).join(chosen, same_row, "left_semi")
    return kept.dropDuplicates(["doc_id", own]).drop(own)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(read_texts(spark, tables_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
