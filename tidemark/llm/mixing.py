"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words. Multiples of the golden ratio, taken
modulo one and mapped through the sources' cumulated shares, say which source fills a slot.
So any stretch of the mix has nearly the right proportions. Each source lays its shuffled
documents end to end, repeats that line as often as needed, and cuts it into blocks. The
n-th slot of a source takes its n-th block, so a source gives as much as it wins slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, read_texts, written

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
TOTAL = 1.5  # words of the mix for each word of the documents
MAX_REPEATS = 2  # times a source may be taken
BLOCK_WORDS = 8, 2048  # least and most words of a slot
SLOTS = 1 << 18  # that a mix has at least, unless slots would be too small: more slots, finer shares
SLOT_GROUP = 1 << 16  # slots numbered together
LINE_GROUP = 10_000  # documents laid out together, on average
GOLDEN = 0x9E3779B97F4A7C15  # the golden ratio's fraction, times 2**64


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL,
                   repeats: int = MAX_REPEATS) -> list[float]:
    """Words to take from each source, by weight; what exceeds ``repeats`` times a source
    goes to the others by their weights, until none is above."""
    share = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), total * sum(sizes)
    while open_ones:
        unit = left / sum(share[i] for i in open_ones)
        full = {i for i in open_ones if unit * share[i] >= repeats * sizes[i]}
        for i in full or open_ones:
            targets[i] = float(repeats * sizes[i]) if full else unit * share[i]
        left -= sum(targets[i] for i in full)
        open_ones = open_ones - full if full else set()
    return targets


def slot_words(targets: list[float]) -> int:
    """Words of each slot of a mix that is to take ``targets``."""
    least, most = BLOCK_WORDS
    return min(max(int(sum(targets)) // SLOTS, least), most)


def schedule(spark: SparkSession, targets: list[float], block_words: int) -> tuple[DataFrame, list[int]]:
    """The slots of a mix that is to take ``targets[i]`` words from source i: ``slot``,
    ``source_no`` and ``block``, the slot's rank within its source; and each source's number of slots."""
    bounds = np.cumsum(targets) / max(sum(targets), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = np.asarray(batch.column(0))
            point = (slot.astype(np.uint64) + np.uint64(1)) * np.uint64(GOLDEN)
            source = np.searchsorted(bounds[:-1], point / 2.0**64, side="right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(source)], ["slot", "source_no"])

    placed = spark.range(-(-round(sum(targets)) // block_words)).mapInArrow(place, "slot long, source_no int").withColumn(
        "part", F.floor(F.col("slot") / SLOT_GROUP))
    parts = written(placed.groupBy("part", "source_no").count(), "slots")
    earlier = F.sum("count").over(Window.partitionBy("source_no").orderBy("part")) - F.col("count")
    rank = F.row_number().over(Window.partitionBy("part", "source_no").orderBy("slot")) - 1
    ranked = (placed.withColumn("rank", rank).join(parts.withColumn("earlier", earlier), ["part", "source_no"])
              .select("slot", "source_no", (F.col("earlier") + F.col("rank")).alias("block")))
    won = dict(parts.groupBy("source_no").agg(F.sum("count")).collect())
    return ranked, [won.get(i, 0) for i in range(len(targets))]


def source_lines(documents: DataFrame) -> tuple[DataFrame, list[int]]:
    """Documents laid end to end in shuffled order, for each source; and the sources' sizes.

    The table has ``doc_id``, ``source``, ``size``, ``source_size``, ``source_no`` (by code
    point, null last) and ``at``, the words before the document on its source's line.
    There must be few enough sources for a list of them.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = written(documents.select("doc_id", "source", size.alias("size"),
                                     F.xxhash64(F.lit("mix"), F.col("doc_id").cast("string")).alias("draw")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda row: (row[0] is None, row[0] or ""))
    sources = F.broadcast(spark.createDataFrame([(i, *row[:2]) for i, row in enumerate(totals)],
                                                "source_no int, name string, source_size long"))
    groups = 1 + sum(row[2] for row in totals) // LINE_GROUP
    named = (sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("part", F.pmod("draw", F.lit(groups))))
    parts = named.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words")
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("draw", "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    lines = (named.withColumn("within", within)
             .join(parts.select("source_no", "part", earlier.alias("earlier")), ["source_no", "part"])
             .withColumn("at", F.col("earlier") + F.col("within")).drop("part", "draw", "earlier", "within"))
    return written(lines, "lines"), [row[1] for row in totals]


def mix(lines: DataFrame, sizes: list[int], targets: list[float]) -> DataFrame:
    """The mix in pieces: ``slot``, ``source_no``, ``at`` (the document's place on its line),
    ``doc_id``, ``first_word`` within the document, and ``n_words``."""
    spark, block_words = lines.sparkSession, slot_words(targets)
    slots, won = schedule(spark, targets, block_words)
    words = [min(n * block_words, MAX_REPEATS * size) for n, size in zip(won, sizes)]
    ends = F.broadcast(spark.createDataFrame(list(enumerate(words)), "source_no int, line_end long"))
    placed = (lines.where("size > 0").join(ends, "source_no")
              .withColumn("from", F.explode(F.array(*(F.col("at") + turn * F.col("source_size") for turn in range(MAX_REPEATS)))))
              .withColumn("to", F.least(F.col("from") + F.col("size"), "line_end")).where("from < to"))
    cut = placed.withColumn("block", F.explode(F.expr(f"sequence(from div {block_words}, (to - 1) div {block_words})")))
    begin = F.greatest("from", F.col("block") * block_words)
    end = F.least("to", (F.col("block") + 1) * block_words)
    return cut.join(slots, ["source_no", "block"]).select(
        "slot", "source_no", "at", "doc_id", (begin - F.col("from")).alias("first_word"), (end - begin).alias("n_words"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """How much of each row the mix takes: ``doc_id``, ``size``, ``source_size``, ``target``
    (both of its source) and ``taken``, in words; and ``slots``, where each of its copies begins.

    Null and empty texts have no words and nothing is taken of them. A null source is a
    source of its own. Repeated rows are documents of their own.
    """
    lines, sizes = source_lines(documents)
    targets = source_targets(sizes)
    begins = F.collect_list(F.when(F.col("first_word") == 0, F.col("slot")))  # one a copy
    taken = mix(lines, sizes, targets).groupBy("source_no", "at").agg(
        F.sum("n_words").alias("taken"), F.sort_array(begins).alias("slots"))
    goals = F.broadcast(documents.sparkSession.createDataFrame(list(enumerate(targets)), "source_no int, target double"))
    # Only rows with words have a place of their own on the line.
    return (lines.withColumn("place", F.when(F.col("size") > 0, F.col("at")))
            .join(taken.withColumnRenamed("at", "place"), ["source_no", "place"], "left").join(goals, "source_no")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    F.coalesce("slots", F.array().cast("array<bigint>")).alias("slots")))


def repeated_by_mix(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as its share of words, rounded,
    and all copies in the order of the slots where they begin."""
    begins = F.array(*(F.min(F.get("slots", F.lit(turn))) for turn in range(MAX_REPEATS)))
    copies = F.round(F.sum("taken") / F.sum("size")).cast("int")
    other, place = free_name(documents, "mixed"), free_name(documents, "place")
    places = (mixed_documents(documents).where("size > 0").groupBy("doc_id").agg(F.slice(begins, F.lit(1), copies).alias(place))
              .select(F.col("doc_id").alias(other), F.explode(place).alias(place)))
    return documents.join(places, F.col("doc_id").eqNullSafe(F.col(other))).orderBy(place).select(*documents.columns)


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixed_documents(read_texts(spark, tables_dir))
